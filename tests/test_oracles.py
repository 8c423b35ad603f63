"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows, tables_dir

CASES = []
for module_name in ("behavior", "web", "marketing", "ads", "logins", "orders", "pairs", "feeds", "visitors"):
    module = importlib.import_module(f"clickflow.plans.{module_name}")
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            if hasattr(module, f"{name}_query"):
                CASES.append((module_name, name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module_name,name", CASES)
def test_query_matches_reference_sql(spark, module_name, name, scale):
    module = importlib.import_module(f"clickflow.plans.{module_name}")
    folder = tables_dir(scale)
    actual = spark_rows(getattr(module, f"{name}_query")(spark, folder))
    expected = duck_rows(getattr(module, f"{name.upper()}_SQL"), folder)
    assert_same_rows(actual, expected)
