"""Plan shape: no Python UDFs, no shuffle in typing and curation, pruning and pushdown."""

import os

import pytest

from lotwash.jobs import feeds, landed, typed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [landed.clean_listings, landed.curate_listings, landed.make_summary,
                                 landed.raw_listing_validation, landed.unparsed_value_counts,
                                 landed.per_file_gate_outcomes, typed.typed_listing_gate,
                                 typed.same_make_pair_count, feeds.csv_scan, feeds.feed_file_validation,
                                 feeds.feed_files_to_typed])
def test_no_python_in_plans(spark, folder, job):
    text = plan(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [landed.clean_listings, landed.curate_listings, landed.missing_marker_flags,
                                 typed.curate_typed_listings, typed.linear_price_features])
def test_row_jobs_do_not_shuffle(spark, folder, job):
    assert "Exchange" not in plan(job(spark, folder))


def test_curation_pushes_null_checks_into_scan(spark, folder):
    text = plan(landed.curate_listings(spark, folder))
    pushed = text[text.index("PushedFilters: ["):].split("]", 1)[0]
    # Text columns are kept as they are, so their NULL checks reach the scan.
    for cell in ("make_cell", "model_cell"):
        assert f"IsNotNull({cell})" in pushed


def test_typed_filters_push_ranges(spark, folder):
    text = plan(typed.filter_year_range(spark, folder))
    assert "GreaterThanOrEqual(year,1990)" in text and "LessThanOrEqual(year,2026)" in text


def test_projection_pruned(spark, folder):
    text = plan(landed.parse_year_cells(spark, folder))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,landed_at:timestamp,year_cell:string>" in text


def test_feed_header_join_is_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan(feeds.feed_files_to_typed(spark, folder))
