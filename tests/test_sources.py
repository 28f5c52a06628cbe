"""Sources and sinks: the JSON column map, catalog tables with key checks, the binary archive."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from ledgerflow.sources import column_map, tables


def test_json_column_map(spark):
    folder = tempfile.mkdtemp(prefix="run-map-", dir="/tmp")
    path = os.path.join(folder, "map.json")
    with open(path, "w") as out:
        json.dump({"05": {"table": "reports", "file": "t05.csv", "columns": {"00": "id", "01": "report_type"}},
                   "06": {"table": "archive", "file": "t06.csv"}, "meta": "v3"}, out)
    got = sorted(tuple(r) for r in column_map.read_column_map(spark, path).collect())
    assert got == [("05", "reports", "t05.csv", "00", "id"), ("05", "reports", "t05.csv", "01", "report_type"),
                   ("06", "archive", "t06.csv", None, None)]
    usable = column_map.column_map_entries(column_map.read_column_map(spark, path))
    assert sorted(r.header for r in usable.collect()) == ["c05_00", "c05_01"]


def test_replace_table_checks_keys(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, card_number string")
    assert tables.replace_table(good, "loaded_cards", primary="id", unique=("card_number",))
    assert tables.read_table(spark, "loaded_cards").count() == 2
    repeated = spark.createDataFrame([(1, "a"), (3, "a")], "id bigint, card_number string")
    with pytest.raises(tables.KeyViolation):
        tables.replace_table(repeated, "loaded_cards", primary="id", unique=("card_number",))
    assert tables.read_table(spark, "loaded_cards").count() == 2
    assert not tables.replace_table(good.limit(0), "loaded_cards", primary="id")
