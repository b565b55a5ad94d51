"""The time-tracking job: repair a tracker export, load the star schema, publish the hours view."""
