"""Compose the repair steps for a single export."""

from functools import cached_property

from pyspark.sql import DataFrame

from tallystar.operators.joins import union_all
from tallystar.plans import backlogs, hours, stories, tasks
from tallystar.scratch import materialize
from tallystar.sources.export import TrackerExport


class RepairedExport:
    """The repaired tables of an export, each a lazy plan that is built on first access.

    Only ``paths``, the flattened backlog hierarchy, is materialized eagerly: it is small, and
    nearly every other table depends on it.
    """

    def __init__(self, export: TrackerExport):
        self.export = export
        self.paths = materialize(backlogs.build_backlog_paths(export.backlogs))

    @cached_property
    def placed_stories(self) -> DataFrame:
        """Source stories with their hierarchy paths."""
        return stories.resolve_story_hierarchy(self.export.stories, self.paths)

    @cached_property
    def source_stories(self) -> DataFrame:
        """Source stories with their hierarchy paths and labels."""
        return stories.attach_labels(self.placed_stories, self.export.labels)

    @cached_property
    def placeholder_stories(self) -> DataFrame:
        """Placeholder stories for tasks without a story."""
        return stories.placeholder_stories(self.export.tasks, self.paths)

    @cached_property
    def all_stories(self) -> DataFrame:
        """All stories staged for the story dimension."""
        return union_all([self.source_stories, self.placeholder_stories])

    @cached_property
    def source_tasks(self) -> DataFrame:
        """Source tasks with effort defaults applied and stories resolved."""
        return tasks.conform_tasks(self.export.tasks, self.paths)

    @cached_property
    def empty_story_tasks(self) -> DataFrame:
        """Placeholder tasks for stories without tasks."""
        return tasks.empty_story_tasks(
            tasks.stories_without_tasks(self.export.stories, self.export.tasks)
        )

    @cached_property
    def direct_hours_tasks(self) -> DataFrame:
        """Placeholder tasks for stories on which a known user has booked time directly."""
        return tasks.direct_hours_tasks(
            hours.stories_with_direct_hours(self.export.stories, self.known_entries)
        )

    @cached_property
    def listed_tasks(self) -> DataFrame:
        """Tasks that appear in the hours view even if they have no hours."""
        return union_all([self.source_tasks, self.empty_story_tasks])

    @cached_property
    def all_tasks(self) -> DataFrame:
        """All tasks staged for the task dimension."""
        return union_all([self.listed_tasks, self.direct_hours_tasks])

    @cached_property
    def possible_tasks(self) -> DataFrame:
        """Source tasks plus both placeholder tasks for every story, whether needed or not.

        Joining hours to this table gives the same result as joining to `all_tasks`, and it needs
        no extra join to build.
        """
        export_stories = self.export.stories
        placeholders = [
            tasks.empty_story_tasks(export_stories),
            tasks.direct_hours_tasks(export_stories),
        ]
        return union_all([self.source_tasks, *placeholders])

    @cached_property
    def known_entries(self) -> DataFrame:
        """Entries of known users, with the user's full name."""
        return hours.join_users(self.export.entries, self.export.users)

    @cached_property
    def daily_minutes(self) -> DataFrame:
        """Known users' minutes, summed per original target, day and user name."""
        return hours.daily_minutes(self.known_entries)
