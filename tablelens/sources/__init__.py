"""Reading inputs and writing job outputs."""

from tablelens.sources.tables import (
    PANEL_SCHEMAS,
    UNIVERSITY_SCHEMAS,
    normalize_names,
    read_csv,
    read_declared,
    read_table,
)
from tablelens.sources.store import (
    fresh_path,
    latest_rows,
    materialise_once,
    publish,
    publish_view,
    read_latest,
    stage_table,
    work_root,
    write_fresh,
)

__all__ = [
    "PANEL_SCHEMAS",
    "UNIVERSITY_SCHEMAS",
    "normalize_names",
    "read_csv",
    "read_declared",
    "read_table",
    "fresh_path",
    "latest_rows",
    "materialise_once",
    "publish",
    "publish_view",
    "read_latest",
    "stage_table",
    "work_root",
    "write_fresh",
]
