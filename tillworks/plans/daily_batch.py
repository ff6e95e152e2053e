"""Daily batch job: count source rows, build, run the quality gate, log completion and report."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import literal, aliased_columns
from tillworks.functions.numbers import to_money
from tillworks.operators.frames import create_literal_df, combine_summaries, union_all
from tillworks.operators.rules import (
    enforce_quality_gate,
    summarise_quality,
    split_invalid_rows,
)
from tillworks.operators.suites import build_orders_gate_rules
from tillworks.plans.bookkeeping import logged_run, utc_now
from tillworks.plans.catalog import MODELS, REPORT, SHOP_FACT
from tillworks.plans.models import stage_models
from tillworks.plans.quality import GATE_VALIDATION_RESULTS, validate_and_write_results
from tillworks.plans.reporting import DAILY_REPORT, append_daily_report
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import Warehouse

FINISHED_STEPS = "daily_batch_steps"
COMPLETIONS = "daily_batch_completions"
QUARANTINED_ORDERS = "fct_orders_quarantine"

_RUN_ID_FORMAT = "%Y%m%dT%H%M%S%f"
_STEP_SCHEMA = "step_name string, status string, observed bigint"


class DailyBatch:
    """A single run of the daily job, identified by its run time.

    Each completed step is checkpointed in the warehouse, so a new process with the same run time
    resumes after the last completed step, and is a no-op if the run is complete.
    """

    def __init__(self, store: Warehouse, run_time: datetime) -> None:
        self.store = store.rooted()
        self.run_time = run_time
        self.run_id = run_time.strftime(_RUN_ID_FORMAT)

    @classmethod
    def latest(cls, store: Warehouse) -> "DailyBatch":
        """Return the run that most recently completed a step."""
        tag = store.latest_tag(FINISHED_STEPS)
        if tag is None:
            raise LookupError("the daily job has never run in this warehouse")
        return cls(store, datetime.strptime(tag.partition("-")[0], _RUN_ID_FORMAT))

    def is_complete(self) -> bool:
        return self._is_finished("report")

    def run(self) -> None:
        """Run the remaining steps, skipping completion and report if the quality gate fails."""
        if self.is_complete():
            return
        with logged_run(self.store, "shop_daily", self.run_time) as run:
            if self.run_to_gate():
                self._step("log_completion", self._log_completion)
                self._step("report", self._report)
            else:
                run.status = "failed"
            run.rows_processed = self._finished("build").first().observed

    def run_to_gate(self) -> bool:
        """Count, build and validate. Return whether the fact table passed the quality gate."""
        self._step(
            "source_count", lambda: self.store.read("raw_orders").groupBy().count()
        )
        self._step("build", self._build)
        fact = self.store.read(SHOP_FACT)
        results = validate_and_write_results(
            self.store, GATE_VALIDATION_RESULTS, fact, build_orders_gate_rules()
        )
        return results.first().suite_passed

    def quarantine_offenders(self) -> None:
        """Move fact rows that violate a quality gate rule to quarantine. Idempotent."""
        fact = self.store.read(SHOP_FACT)
        with ScratchSpace(self.store.spark) as scratch:
            valid_df, invalid_df = split_invalid_rows(
                fact, build_orders_gate_rules(), scratch.save
            )
            staged = self.store.draft_all(
                {QUARANTINED_ORDERS: invalid_df, SHOP_FACT: valid_df}
            )
        # Publish the quarantine table first so a failure between the two writes loses no rows.
        self.store.publish(staged[QUARANTINED_ORDERS], "append", self.run_id)
        self.store.publish(staged[SHOP_FACT], "overwrite", self.run_id)

    def verdicts(self) -> DataFrame:
        return self.store.read(GATE_VALIDATION_RESULTS)

    def steps(self) -> DataFrame:
        """Return one row per step and per quality gate rule, with its status and observed value."""
        rule_results = self.verdicts().selectExpr(
            "rule_name AS step_name",
            "if(passed, 'success', 'failed') AS status",
            "unexpected AS observed",
        )
        pre_gate_steps = map(self._outcome, ("source_count", "build"))
        post_gate_steps = map(self._outcome, ("log_completion", "report"))
        return union_all([*pre_gate_steps, rule_results, *post_gate_steps])

    def _build(self) -> DataFrame:
        staged = stage_models(self.store, MODELS)
        self.store.publish_all(staged.values())
        return staged[SHOP_FACT].rows.groupBy().count()

    def _log_completion(self) -> DataFrame:
        entry = summarise_quality(self.verdicts()).selectExpr(
            f"{literal(self.run_time)} AS run_time", "rules_passed", "rules_total"
        )
        return self.store.append(COMPLETIONS, entry, self.run_id).select("rules_passed")

    def _report(self) -> DataFrame:
        report = self.store.read(REPORT)
        record = append_daily_report(self.store, report, self.run_time, tag=self.run_id)
        return record.select("total_orders")

    def _step(self, name: str, step_fn: Callable[[], DataFrame]) -> None:
        """Run ``step_fn`` and record the single metric it returns, unless already completed."""
        if not self._is_finished(name):
            entry = (
                step_fn()
                .toDF("figure")
                .selectExpr(
                    f"{literal(self.run_time)} AS run_time",
                    f"{literal(name)} AS step_name",
                    "bigint(figure) AS observed",
                )
            )
            self.store.append(FINISHED_STEPS, entry, f"{self.run_id}-{name}")

    def _is_finished(self, name: str) -> bool:
        return self.store.has_tag(FINISHED_STEPS, f"{self.run_id}-{name}")

    def _finished(self, name: str) -> DataFrame:
        return self.store.read_tagged(FINISHED_STEPS, f"{self.run_id}-{name}")

    def _outcome(self, name: str) -> DataFrame:
        if self._is_finished(name):
            return self._finished(name).selectExpr(
                "step_name", "'success' AS status", "observed"
            )
        skipped_row = {"step_name": name, "status": "skipped"}
        return create_literal_df(self.store.spark, [skipped_row], _STEP_SCHEMA)


def run_daily_batch(
    spark: SparkSession, source: str, warehouse: str, run_time: datetime | None = None
) -> DataFrame:
    """Run the daily job and return its step results. Raise if the quality gate fails."""
    batch = DailyBatch(Warehouse(spark, warehouse, source), run_time or utc_now())
    batch.run()
    enforce_quality_gate(batch.verdicts())
    return batch.steps()


def resume_daily_batch(
    spark: SparkSession, source: str, warehouse: str, quarantine: bool = False
) -> DataFrame:
    """Resume the latest daily run, optionally quarantining rows that fail the gate first."""
    batch = DailyBatch.latest(Warehouse(spark, warehouse, source))
    if quarantine and not batch.is_complete() and not batch.run_to_gate():
        batch.quarantine_offenders()
    return run_daily_batch(spark, source, warehouse, batch.run_time)


def daily_batch_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the daily job and return its step results, even if the quality gate fails."""
    batch = DailyBatch(Warehouse(spark, warehouse, source), run_time or utc_now())
    batch.run()
    return batch.steps()


def daily_batch_resume(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run a recovery in a fresh warehouse and return a one-row summary of its impact.

    Runs the job up to the quality gate, quarantines the invalid rows, then restarts the job twice.
    The second restart must be a no-op.
    """
    store = Warehouse(spark, source=source).rooted()
    batch = DailyBatch(store, utc_now())
    batch.run_to_gate()
    fact_before = store.read(SHOP_FACT)
    results_before = batch.verdicts()
    batch.quarantine_offenders()
    for _ in range(2):
        DailyBatch.latest(store).run()
    valid_amount = to_money("coalesce(sum(order_amount), 0)")
    return combine_summaries(
        fact_before.agg(*aliased_columns(fact_rows="count(*)")),
        store.read(QUARANTINED_ORDERS).agg(
            *aliased_columns(quarantined_rows="count(*)")
        ),
        store.read(SHOP_FACT).agg(
            *aliased_columns(kept_rows="count(*)", kept_amount=valid_amount)
        ),
        summarise_quality(results_before).selectExpr(
            "rules_passed AS rules_passed_before"
        ),
        summarise_quality(batch.verdicts()).selectExpr(
            "rules_passed AS rules_passed_after"
        ),
        store.read(COMPLETIONS).agg(*aliased_columns(completion_entries="count(*)")),
        store.read(DAILY_REPORT).agg(
            *aliased_columns(report_total_orders="max(total_orders)")
        ),
    )
