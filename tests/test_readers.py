"""CSV input is matched by column name."""

from __future__ import annotations

import pytest

from lexpulse.sources.readers import load_csv
from lexpulse.sources.schemas import TABLE_SCHEMAS


def test_csv_columns_in_another_order_keep_their_values(spark, tmp_path):
    path = tmp_path / "workspaces.csv"
    path.write_text("plan,extra,country,workspace_id,signup_date,firm_size_bucket\npro,x,IT,w1,2025-01-02,\n")
    row = load_csv(spark, str(path), TABLE_SCHEMAS["workspaces"]).first().asDict()
    assert (row["workspace_id"], row["country"], row["plan"], row["firm_size_bucket"]) == ("w1", "IT", "pro", None)
    assert str(row["signup_date"]) == "2025-01-02"


def test_csv_without_a_column_raises(spark, tmp_path):
    path = tmp_path / "workspaces.csv"
    path.write_text("plan,country\npro,IT\n")
    with pytest.raises(ValueError, match="workspace_id"):
        load_csv(spark, str(path), TABLE_SCHEMAS["workspaces"])
