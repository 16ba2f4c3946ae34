"""End-to-end pipeline tests, including reruns and resuming after a failure."""

import json

import pytest

from patentloom import MissingInputError, open_store
from patentloom.plans.full_run import STAGES, PipelineRun, run_project
from tests.compare import collect_rows
from tests.tables import SMALL_SOURCES, write_archives


def test_rerun_overwrites_all_outputs(spark, tmp_path):
    source_dir = write_archives(tmp_path / "sources", **SMALL_SOURCES)
    output_dir = tmp_path / "output"

    def read_analysis():
        return json.loads(
            (output_dir / "analysis" / "advanced_analysis.json").read_bytes()
        )

    ranking_df = run_project(spark, source_dir, str(output_dir), keep_unassigned=True)
    assert collect_rows(ranking_df) == [("US", 2, 1), ("NA", 2, 1)]
    assert read_analysis()["topic"] == "Chemistry Patents — Advanced Analysis"
    assert read_analysis()["corporate_vs_independent"] == [
        {"inventor_type": "Corporate", "patents": 2},
        {"inventor_type": "Independent", "patents": 1},
    ]

    assert collect_rows(
        run_project(spark, source_dir, str(output_dir), "F21", resume=True)
    ) == [("US", 1, 1)]
    assert (read_analysis()["topic"], read_analysis()["top5_countries"]) == (
        "CPC F21",
        ["US"],
    )
    assert PipelineRun(
        spark, source_dir, str(output_dir), "F21"
    ).finished_stages() == list(STAGES)
    subdirs = {path.name for path in output_dir.iterdir() if path.is_dir()}
    assert subdirs == {
        "raw",
        "clean",
        "store",
        "queries",
        "summary",
        "charts",
        "analysis",
    }


def test_interrupted_run_resumes_from_load_stage(spark, tmp_path):
    paths = write_archives(tmp_path / "sources", **SMALL_SOURCES), str(
        tmp_path / "output"
    )
    stages, executed_steps = STAGES[:4], []

    def fail_during_load(step):
        if step == "load:companies":
            raise ConnectionError

    with pytest.raises(ConnectionError):
        PipelineRun(spark, *paths, on_step=fail_during_load).run(stages)
    pipeline = PipelineRun(spark, *paths, on_step=executed_steps.append)
    assert (tmp_path / "output" / "store" / "patents.parquet").exists()
    with pytest.raises(MissingInputError, match="half loaded"):
        open_store(spark, pipeline.folder("store"))
    with pytest.raises(MissingInputError, match="needs the stage load"):
        pipeline.run(["query"])

    pipeline.run(stages, resume=True)
    assert [step for step in executed_steps if ":" not in step] == ["load", "query"]
    assert collect_rows(pipeline.answer("yearly_trends")) == [
        ("1999", "1"),
        ("2021", "2"),
    ]

    pipeline.run(["clean"])
    assert pipeline.finished_stages() == ["extract", "clean"]


def test_empty_raw_file_fails_run_before_clean_stage(spark, tmp_path):
    source_dir = write_archives(tmp_path / "sources", **SMALL_SOURCES)
    with pytest.raises(MissingInputError, match="raw_patents is empty"):
        run_project(spark, source_dir, str(tmp_path / "output"), prefix="H")
    assert not (tmp_path / "output" / "clean").exists()
