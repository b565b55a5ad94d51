"""Products, projects and sprints, which the tracker stores in one self-referencing table."""

from pyspark.sql import DataFrame

from tallystar.operators.joins import lookup, union_all

# The tracker's backlogtype values. Any other spelling matches none of the three levels.
PRODUCT = "Product"
PROJECT = "Project"
SPRINT = "Iteration"

PATH_COLUMNS = (
    "product_id",
    "product_name",
    "project_id",
    "project_name",
    "sprint_id",
    "sprint_name",
)


def filter_by_type(backlogs: DataFrame, backlog_type: str) -> DataFrame:
    """Return the backlogs of the given type, with all their columns."""
    return backlogs.filter(f"backlogtype = '{backlog_type}'")


def select_products(backlogs: DataFrame) -> DataFrame:
    """Return the ``id`` and ``name`` of each product."""
    return filter_by_type(backlogs, PRODUCT).select("id", "name")


def select_projects(backlogs: DataFrame) -> DataFrame:
    """Return the ``id``, ``name`` and unvalidated ``product_id`` of each project."""
    return filter_by_type(backlogs, PROJECT).selectExpr(
        "id", "name", "parent_id AS product_id"
    )


def sprints(backlogs: DataFrame) -> DataFrame:
    """Return the ``id``, ``name`` and unvalidated ``project_id`` of each sprint."""
    return filter_by_type(backlogs, SPRINT).selectExpr(
        "id", "name", "parent_id AS project_id"
    )


def check_parent_links(
    products_df: DataFrame, projects_df: DataFrame, sprints_df: DataFrame
) -> DataFrame:
    """Union the three levels; ``parent_ok`` is false where a non-null parent key has no match."""

    def check_foreign_key(
        df: DataFrame, level: str, foreign_key: str, parents: DataFrame
    ) -> DataFrame:
        return lookup(df, parents, foreign_key, ["true AS found"]).selectExpr(
            f"'{level}' AS level",
            *df.columns,
            f"{foreign_key} IS NULL OR found IS TRUE AS parent_ok",
        )

    levels = [
        products_df.selectExpr("'product' AS level", "*", "true AS parent_ok"),
        check_foreign_key(projects_df, "project", "product_id", products_df),
        check_foreign_key(sprints_df, "sprint", "project_id", projects_df),
    ]
    return union_all(levels).select(
        "level", "id", "name", "product_id", "project_id", "parent_ok"
    )


def build_backlog_paths(backlogs: DataFrame) -> DataFrame:
    """Return each backlog's ``id`` with `PATH_COLUMNS` for itself and its validly linked ancestors.

    Flattening the hierarchy once on this small table avoids a join per level on the larger ones.
    """
    base_paths = backlogs.selectExpr(
        "id",
        f"IF(backlogtype = '{SPRINT}', id, NULL) AS sprint_id",
        f"IF(backlogtype = '{SPRINT}', name, NULL) AS sprint_name",
        f"CASE backlogtype WHEN '{SPRINT}' THEN parent_id WHEN '{PROJECT}' THEN id END AS project",
        f"IF(backlogtype = '{PRODUCT}', id, NULL) AS own_product",
    )
    project_cols = [
        "id AS project_id",
        "name AS project_name",
        "product_id AS product_above",
    ]
    with_project = lookup(
        base_paths, select_projects(backlogs), "project", project_cols
    ).selectExpr("*", "coalesce(product_above, own_product) AS product")
    product_cols = ["id AS product_id", "name AS product_name"]
    return lookup(
        with_project, select_products(backlogs), "product", product_cols
    ).select("id", *PATH_COLUMNS)


def filter_complete_sprints(paths: DataFrame) -> DataFrame:
    """Return the paths of sprints that have both a project and a product."""
    return paths.dropna(subset=["sprint_id", "product_id"])
