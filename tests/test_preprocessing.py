"""Tests for preprocessing outputs and reports. The malformed capture files are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from flowsift.catalog import DEFAULT_CATALOG, DEFAULT_FAMILIES
from flowsift.errors import UnsupportedYearError
from flowsift.plans import captures as queries
from flowsift.plans.captures_sql import PREPROCESS_CAPTURES, UPSERT_REDELIVERED_CAPTURES
from flowsift.sources.tables import read_catalog, read_table
from tests.odd_tables import EDGE_CASE_FILE_NAMES
from tests.support import read_json


@pytest.fixture
def raw_dir(tmp_path):
    contents = {
        "a.csv": (
            b"\xef\xbb\xbfDst Port, Flow Duration,Label\r\n"
            b"80,Infinity,Benign\r\n21,1e12,SSH-Bruteforce"
        ),
        "b [2].csv": (
            b"Label,Extra,Dst Port\nWeb Attack \x96 XSS,x,443\n"
            b"Label,Extra,Dst Port\n\nnan,x,1\nBot,x,1,2\n"
        ),
        "unlabelled.csv": b"Dst Port\n1\n",
        "empty.csv": b"",
        "notes.txt": b"Label\nBot\n",
    }
    year_dir = tmp_path / "raw" / "2018"
    year_dir.mkdir(parents=True)
    for name, content in contents.items():
        (year_dir / name).write_bytes(content)
    return year_dir.parent


def test_default_catalog_and_families_match_input_tables(spark, tiny_dir):
    assert read_catalog(spark, tiny_dir) == DEFAULT_CATALOG
    assert (
        dict(read_table(spark, tiny_dir, "label_families").collect())
        == DEFAULT_FAMILIES
    )


def test_reads_hidden_files_and_names_with_special_characters(spark, tmp_path):
    (tmp_path / "2018").mkdir()
    for port, name in enumerate(EDGE_CASE_FILE_NAMES):
        (tmp_path / "2018" / name).write_bytes(b"Dst Port,Label\n%d,Bot" % port)
    flows_df = queries.preprocess_folders(spark, str(tmp_path), years=(2018,))
    assert dict(flows_df.select("dst_port", "file_name").collect()) == dict(
        enumerate(EDGE_CASE_FILE_NAMES)
    )


def test_rejects_unsupported_year(spark, tiny_dir):
    with pytest.raises(UnsupportedYearError):
        queries.preprocess_captures(spark, tiny_dir, years=(2019,))
