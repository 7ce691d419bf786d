"""Reference implementations of the reports in DuckDB SQL, used to cross-check their results."""

import sys
from collections.abc import Callable
from importlib.resources import files


def load_report_sql(report: Callable) -> str:
    """Load a report's SQL from ``sql/<report name>.sql`` in the report's package."""
    package = sys.modules[report.__module__].__package__
    return files(package).joinpath("sql", f"{report.__name__}.sql").read_text()
