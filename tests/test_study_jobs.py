"""Tests for study and report job outputs, job parameters, and the CLI."""

import pyarrow.compute as pc
import pyarrow.parquet as pq

from orbitgauge import cli
from orbitgauge.functions.bands import Band, SizeBands
from orbitgauge.operators.studies import SizeStudy
from orbitgauge.plans import archive, drag, reports, short_gap, size, study_runs
from orbitgauge.sources.store import Store, Table
from tests.support import assert_same_rows, run_reference_sql, values

STORED_REPORTS = {
    short_gap.short_gap_study: [
        "letter_values",
        "letter_value_outliers",
        "correlation_matrix",
        "density_1d",
    ],
    drag.drag_study: ["shape_counts"],
    size.size_study: [
        "mass_classes",
        "volume_classes",
        "area_classes",
        "cohort_objects",
        "cadence_vs_worst_error",
        "radius_series",
        "banded_relation_points",
    ],
}


def test_studies_write_to_shared_store_without_overwriting_each_other(
    spark, data_dir, tmp_path, stored_datasets
):
    for job in STORED_REPORTS:
        job(spark, data_dir, tmp_path)
        assert_same_rows(
            size.lookup_object(spark, data_dir, tmp_path),
            run_reference_sql("lookup_object", data_dir),
        )
    store = Store(spark, tmp_path)
    for job, report_names in STORED_REPORTS.items():
        study = job.__name__.removesuffix("_study")
        assert_same_rows(
            store.read(Table(f"{study}/study_rows")),
            run_reference_sql(job.__name__, data_dir),
        )
        for name in report_names:
            assert_same_rows(
                store.read(Table(f"{study}/{name}")), run_reference_sql(name, data_dir)
            )
        for name in ("filter_attrition", "relation_points"):
            expected = run_reference_sql(name, data_dir).filter(
                pc.field("study") == study
            )
            assert_same_rows(store.read(Table(f"{study}/{name}")), expected)


def test_size_study_applies_custom_parameters_and_lookup_reads_from_store(
    spark, data_dir, tmp_path, stored_datasets
):
    heavy_bands = (Band("heavy", 50, None),)
    bands = SizeBands(satellite_mass=heavy_bands, row_mass=heavy_bands)
    expected = run_reference_sql("size_study", data_dir).filter(
        pc.field("overallcovariance") < 0.2
    )
    assert_same_rows(
        size.size_study(
            spark, data_dir, tmp_path, study=SizeStudy(max_error=0.2), bands=bands
        ),
        expected,
    )
    heavy_count = expected.filter(pc.field("mass") > 50).num_rows
    assert values(
        Store(spark, tmp_path).read(Table("size/mass_classes")), "band", "n_rows"
    ) == [("heavy", heavy_count)]

    for column in ("norad_cat_id", "launch_id"):
        lookup_value = expected[column][0].as_py()
        result_df = size.lookup_object(
            spark, "no tables are read", tmp_path, **{column: lookup_value}
        )
        assert_same_rows(
            result_df,
            expected.filter(pc.field(column) == lookup_value).select(result_df.columns),
        )
    assert size.lookup_object(
        spark, "no tables are read", tmp_path, norad_cat_id=-1
    ).isEmpty()


def test_relation_points_are_partitioned_by_study_and_axes(
    spark, data_dir, tmp_path, stored_datasets
):
    study_runs.relation_points(spark, data_dir, tmp_path)
    [partition_dir] = tmp_path.glob(
        "relation_points/*/study=size/x_name=bstar/y_name=alt"
    )
    assert (
        pq.read_table(partition_dir).num_rows
        == run_reference_sql("size_study", data_dir).num_rows
    )


def test_data_dictionary_writes_partitions_shape_prevalence_and_name_count(
    spark, data_dir, tmp_path, stored_datasets
):
    reports.data_dictionary(spark, data_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert len(list(tmp_path.glob("dictionary/*/field_group=*"))) == 3
    assert_same_rows(
        store.read(reports.SHAPE_PREVALENCE),
        run_reference_sql("shape_prevalence", data_dir),
    )
    expected_names = run_reference_sql("distinct_values", data_dir).filter(
        pc.field("column_name") == "name"
    )
    assert_same_rows(store.read(reports.SATELLITE_NAMES), expected_names)


def test_tle_line_audit_quarantines_raw_lines(spark, data_dir, tmp_path):
    archive.tle_line_audit(spark, data_dir, tmp_path)
    raw_lines = run_reference_sql("clean_sets", data_dir).select(
        ["gp_id", "tle_line1", "tle_line2"]
    )
    expected = run_reference_sql("tle_line_audit", data_dir).join(raw_lines, "gp_id")
    assert_same_rows(Store(spark, tmp_path).read(archive.QUARANTINED_SETS), expected)


def test_cli_runs_job_and_saves_result(spark, data_dir, tmp_path):
    catalog = run_reference_sql("payload_catalog", data_dir)
    launch_id = catalog["launch_id"][0].as_py()
    cli.main(
        [
            "payload_catalog",
            data_dir,
            f'launches=["{launch_id}"]',
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "result"),
        catalog.filter(pc.field("launch_id") == launch_id),
    )
