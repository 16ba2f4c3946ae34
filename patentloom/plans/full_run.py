"""Run the pipeline end to end, from source archives to reports, resumable from a failed stage."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import STORE_SCHEMAS
from patentloom.operators.extract import TOPICS, get_topic
from patentloom.operators.quality import daily_counts
from patentloom.plans import reports
from patentloom.plans.aggregates import OpenStore
from patentloom.plans.charts import chart_datasets
from patentloom.plans.checking import require_valid_inputs
from patentloom.plans.cleaning import clean_files
from patentloom.plans.extraction import extract_by_class, extract_named_topic
from patentloom.plans.loading import load_tables
from patentloom.plans.outputs import csv_path
from patentloom.plans.query_suite import run_query_suite
from patentloom.plans.staging import stage_archives
from patentloom.sources import files
from patentloom.sources.bulk import SourceFormat, Sources
from patentloom.sources.delimited import scan_csv

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to the upstream stage whose output it reads.
STAGE_DEPENDENCIES = {
    "extract": None,
    "clean": "extract",
    "load": "clean",
    "query": "load",
    "summary": "load",
    "charts": "load",
    "analysis": "load",
}
STAGES = tuple(STAGE_DEPENDENCIES)


def _log_step(step: str) -> None:
    log.info("Starting %s", step)


class PipelineRun:
    """A pipeline run for one topic that reads ``sources`` and writes under ``output_dir``.

    Each stage persists its output (``raw``, ``clean``, ``store``, ``queries``, ``summary``,
    ``charts``, ``analysis``) and is then marked finished in ``progress.json``. Starting a stage
    invalidates it and all downstream stages in that file, so stale or partial output is never
    treated as complete. ``on_step`` is called before each stage, and before each table is loaded
    (as ``load:<table>``), and may raise to abort the run.

    A named ``topic`` overrides ``prefix`` and is extracted with all inventors and companies. The
    remaining settings are passed to the extract job.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        output_dir: str,
        prefix: str = TOPICS["chemistry"].prefix,
        cap: int | None = None,
        keep_unassigned: bool = False,
        on_step: Callable[[str], None] = _log_step,
        topic: str | None = None,
        date_formats: Sequence[str] = (),
        use: SourceFormat | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.on_step = on_step
        self.topic = topic
        self.prefix = prefix if topic is None else get_topic(topic).prefix
        self.selection = {
            "sources": sources if isinstance(sources, str) else dict(sources),
            **({"prefix": prefix} if topic is None else {"name": topic}),
            "cap": cap,
            "keep_unassigned": keep_unassigned,
            "date_formats": date_formats,
            "use": use,
        }
        self._store: OpenStore | None = None

    def run(self, stages: Sequence[str] = STAGES, resume: bool = False) -> None:
        """Run ``stages`` in order, overwriting their outputs; ``resume`` skips finished stages."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
        self._store = None
        for stage in sorted(stages, key=STAGES.index):
            finished = self.finished_stages()
            if resume and stage in finished:
                continue
            upstream = STAGE_DEPENDENCIES[stage]
            if upstream and upstream not in finished:
                raise files.MissingInputError(
                    f"Stage {stage} needs the stage {upstream} to finish."
                )
            self.on_step(stage)
            still_valid = [other for other in finished if not _depends_on(other, stage)]
            self._record(still_valid)
            self._run_stage(stage)
            self._record([*still_valid, stage])

    def finished_stages(self) -> list[str]:
        """Return the stages recorded as finished with the same extract settings as this run."""
        try:
            progress = json.loads(
                files.read_text(self.spark, self.folder("progress.json")) or ""
            )
        except json.JSONDecodeError:
            return []
        selection_matches = progress["selection"] == json.loads(
            json.dumps(self.selection)
        )
        return progress["finished"] if selection_matches else []

    def folder(self, name: str) -> str:
        """Return the path of one of the run's outputs."""
        return files.join(self.output_dir, name)

    def answer(self, name: str) -> DataFrame:
        """Read a result saved by the query stage, with all columns as strings."""
        return scan_csv(self.spark, csv_path(self.folder("queries"), name))

    def _record(self, finished: list[str]) -> None:
        progress = json.dumps(
            {"selection": self.selection, "finished": finished}, indent=2
        )
        files.write_text(self.spark, self.folder("progress.json"), progress)

    def _run_stage(self, stage: str) -> None:
        spark = self.spark
        raw_dir = self.folder("raw")
        clean_dir = self.folder("clean")
        match stage:
            case "extract":
                extract = extract_named_topic if self.topic else extract_by_class
                extract(spark, output_dir=raw_dir, **self.selection)
            case "clean":
                require_valid_inputs(spark, raw_dir)
                clean_files(
                    spark, raw_dir, clean_dir, self.selection["keep_unassigned"]
                )
            case "load":
                load_tables(
                    spark,
                    clean_dir,
                    self.folder("store"),
                    before_table=self._announce_table,
                )
            case "query":
                run_query_suite(spark, self._open_store(), self.folder("queries"))
            case "summary":
                headings = self._headings(title="Patent Intelligence Report")
                reports.summary_report(
                    spark, self._open_store(), self.output_dir, **headings
                )
            case "charts":
                chart_datasets(spark, self._open_store(), self.output_dir)
            case "analysis":
                headings = self._headings()
                reports.analysis_report(
                    spark, self._open_store(), self.output_dir, **headings
                )

    def _announce_table(self, table: str) -> None:
        self.on_step(f"load:{table}")

    def _open_store(self) -> OpenStore:
        """Open the store once per :meth:`run` call so that stages share its aggregates."""
        self._store = OpenStore.of(self.spark, self._store or self.folder("store"))
        return self._store

    def _headings(self, **generic_headings: str) -> dict[str, str]:
        """Return heading overrides for other topics, since the report defaults assume chemistry."""
        if self.prefix == TOPICS["chemistry"].prefix:
            return {}
        cpc_label = f"CPC {self.prefix}"
        return {
            "topic": f"{self.topic.title()} ({cpc_label})" if self.topic else cpc_label,
            **generic_headings,
        }


def _depends_on(stage: str | None, upstream: str) -> bool:
    return stage is not None and (
        stage == upstream or _depends_on(STAGE_DEPENDENCIES[stage], upstream)
    )


def run_project(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    prefix: str = TOPICS["chemistry"].prefix,
    cap: int | None = None,
    keep_unassigned: bool = False,
    resume: bool = False,
    **reading: object,
) -> DataFrame:
    """Run all stages for a CPC class prefix and return the saved country ranking."""
    pipeline = PipelineRun(
        spark, sources, output_dir, prefix, cap, keep_unassigned, **reading
    )
    pipeline.run(resume=resume)
    ranking = pipeline.answer("country_trends")
    count_cols = [
        ranking[name].cast("bigint") for name in ("patent_count", "inventor_count")
    ]
    return ranking.select("country", *count_cols)


def run_topic(
    spark: SparkSession,
    name: str,
    sources: Sources,
    output_dir: str,
    resume: bool = False,
    **settings: object,
) -> DataFrame:
    """Run all stages for a named topic and return the saved summary, flattened into rows."""
    PipelineRun(spark, sources, output_dir, topic=name, **settings).run(resume=resume)
    return reports.flatten_summary(reports.read_summary(spark, output_dir))


def ingest_release(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    prefix: str = TOPICS["chemistry"].prefix,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Stage, extract and clean a release whose file names, headers and date formats may vary.

    Overwrites the ``staged``, ``raw`` and ``clean`` subdirectories. Returns patent, inventor and
    company counts per filing date from the clean files; an unhandled date format shows up as a gap.
    """
    staged_dir, raw_dir, clean_dir = (
        files.join(output_dir, name) for name in ("staged", "raw", "clean")
    )
    stage_archives(spark, sources, staged_dir)
    extract_by_class(
        spark, staged_dir, raw_dir, prefix, date_formats=date_formats, use="staged"
    )
    clean_files(spark, raw_dir, clean_dir, date_formats=date_formats)
    patents, links = (
        scan_csv(spark, csv_path(clean_dir, f"clean_{name}"), STORE_SCHEMAS[name])
        for name in ("patents", "relationships")
    )
    return daily_counts(patents, links)
