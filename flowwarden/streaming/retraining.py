"""Streaming flow scoring that retrains and swaps the model when recall drops below the policy threshold."""

import logging
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from flowwarden.functions.values import week_start
from flowwarden.operators.attribution import explanation
from flowwarden.operators.retraining import retrain
from flowwarden.operators.scoring import decide
from flowwarden.operators.training import DEFAULT_FOREST, ForestSettings
from flowwarden.policy import DEFAULT_POLICY, DEFAULT_THRESHOLDS, Policy, Thresholds
from flowwarden.session import materialize
from flowwarden.sources.models import ModelStore, StoredModel
from flowwarden.sources.tables import SCHEMAS, create_local_df, stream_table
from flowwarden.sources.workspace import Workspace
from flowwarden.streaming.runner import (
    CATCH_UP,
    Pace,
    foreach_batch_writer,
    run_streams,
)
from flowwarden.streaming.scoring import (
    DECISION_SCHEMA,
    drop_audit_columns,
    with_logged_at,
)

log = logging.getLogger(__name__)

CHECK_SCHEMA = """
    check_no bigint, micro_batch bigint, decided_week date, ends_batch boolean, week_start date, model_version string,
    attacks bigint, detected bigint, failed_batch bigint, failed_week date"""

_MIN_DATE = date(1900, 1, 1)


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    pace: Pace = CATCH_UP,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score streaming flows, retrain when recall drops below the policy threshold, and hot-swap the model.

    Recall is aggregated by arrival week and checked after every micro-batch, with no minimum attack count.
    When a check fails, the decisions so far are committed and a replacement is trained in the background on
    all flows scored up to that point. With a trigger interval, the old model keeps serving until the new one
    is ready. In catch-up mode the stream blocks on training, so the result doesn't depend on timing.

    Returns one row per flow with the model version that scored it. The stored log also has explanations and
    timestamps, and the `recall_checks` table records when and why each model was swapped in.
    """
    workspace = Workspace(spark, output_dir)
    flows = stream_table(spark, data_dir, "flows", pace.source_options(), spread=True)
    with ThreadPoolExecutor(max_workers=1) as training_pool:
        models = ModelRotation(
            workspace,
            ModelStore(spark, data_dir),
            forest,
            training_pool,
            waits=not pace.interval,
        )
        scorer = RetrainingScorer(workspace, models, thresholds, policy)
        flows_with_week = flows.withColumn("week_start", week_start("received_ts"))
        run_streams(
            workspace,
            pace,
            retrain_and_swap=foreach_batch_writer(flows_with_week, scorer.process),
        )
        models.finish()
    return drop_audit_columns(scorer.decisions.read())


class RecallCheck(NamedTuple):
    """The stream's scoring progress and the serving model's recall counts for the current week.

    Once the model fails a check, `failed_batch` and `failed_week` mark its replacement's training data cutoff.
    """

    check_no: int
    micro_batch: int
    decided_week: date
    ends_batch: bool
    week_start: date
    model_version: str
    attacks: int = 0
    detected: int = 0
    failed_batch: int | None = None
    failed_week: date | None = None

    def followed_by(
        self,
        batch: int,
        version: str,
        arrival_week: date,
        attacks: int,
        detected: int,
        least_recall: float,
    ) -> "RecallCheck":
        """Return the next check. Counts reset on a new week or model; late flows count toward the current week."""
        same_model = version == self.model_version
        current_week = max(arrival_week, self.week_start)
        if same_model and current_week == self.week_start:
            attacks = attacks + self.attacks
            detected = detected + self.detected
        check = RecallCheck(
            self.check_no + 1,
            batch,
            arrival_week,
            False,
            current_week,
            version,
            attacks,
            detected,
        )
        if same_model and self.failed_week:
            return check._replace(
                failed_batch=self.failed_batch, failed_week=self.failed_week
            )
        if attacks and detected / attacks < least_recall:
            return check._replace(failed_batch=batch, failed_week=arrival_week)
        return check


class ModelRotation:
    """Manages a stream's serving model and trains replacements on the stored flows in a background thread."""

    def __init__(
        self,
        workspace: Workspace,
        deployed: ModelStore,
        forest: ForestSettings,
        training_pool: Executor,
        waits: bool,
    ) -> None:
        self.store = workspace.models
        self.forest = forest
        self.fitter = training_pool
        self.waits = waits
        self.flows = workspace.ledger(
            "seen_flows", f"{SCHEMAS['flows']}, week_start date"
        )
        self.store.copy_from(deployed)
        self.first = self._serving = deployed.current()
        self._fit: Future | None = None

    def prepare(self, check: RecallCheck) -> None:
        """Start training a replacement if the check's model has failed and no training is in progress."""
        if self._serving.version != check.model_version:
            self._serving = self.store.model(check.model_version)
        if check.failed_week and self._fit is None:
            self._fit = self.fitter.submit(self._successor, self._serving, check)

    def after(self, check: RecallCheck) -> tuple[StoredModel, RecallCheck]:
        """Return the next serving model and the check, resetting its counts and failure if the model is swapped."""
        self.prepare(check)
        if self._fit is None or not (self.waits or self._fit.done()):
            return self._serving, check
        self._serving, self._fit = self._fit.result(), None
        log.warning("model %s takes over after %s", self._serving.version, check)
        return self._serving, check._replace(
            attacks=0, detected=0, failed_batch=None, failed_week=None
        )

    def finish(self) -> None:
        """Wait for any in-progress training, so that the model is available on restart."""
        if self._fit is not None:
            self._fit.result()

    def _successor(
        self, old_model: StoredModel, failed_check: RecallCheck
    ) -> StoredModel:
        batch = failed_check.failed_batch
        name = f"successor-of-{old_model.version}-after-batch-{batch}-week-{failed_check.failed_week}"
        if existing_models := [
            model for model in self.store.models() if model.name == name
        ]:
            return existing_models[0]
        batch_df = self.flows.read(since=batch, before=batch + 1).filter(
            col("week_start") <= failed_check.failed_week
        )
        training_df = self.flows.read(before=batch).union(batch_df)
        return retrain(training_df, old_model, self.store, self.forest, name)


class RetrainingScorer:
    """Scores a micro-batch in steps, each using one model and writing one batch of the decision log.

    A step is complete once its decisions are committed. A replay resumes after the last completed step,
    so logged decisions are never recomputed.
    """

    def __init__(
        self,
        workspace: Workspace,
        models: ModelRotation,
        thresholds: Thresholds,
        policy: Policy,
    ) -> None:
        self.spark = workspace.spark
        self.models = models
        self.thresholds = thresholds
        self.policy = policy
        self.decisions = workspace.ledger("adaptive_decisions", DECISION_SCHEMA)
        self.checks = workspace.ledger("recall_checks", CHECK_SCHEMA)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Score a micro-batch. A multi-week backlog is checked week by week, as if it had arrived in real time."""
        pending_df = self.models.flows.append_once(batch_df, batch)
        step = self.decisions.next_batch()
        check = self._last_check(step)
        while check.micro_batch < batch or not check.ends_batch:
            if check.micro_batch == batch:
                pending_df = pending_df.filter(col("week_start") > check.decided_week)
            check = self._decide_step(pending_df, check, batch, step)
            step = step + 1
            self.models.prepare(check)

    def _decide_step(
        self, pending_df: DataFrame, check: RecallCheck, batch: int, step: int
    ) -> RecallCheck:
        """Score all pending flows once and log the decisions, stopping after a week that blocks on retraining."""
        model, check = self.models.after(check)
        scored_df = materialize(decide(pending_df, model, self.thresholds))
        is_attack = col("true_label") == 1
        count_exprs = count_if(is_attack), count_if(
            is_attack & (col("predicted_label") == 1)
        )
        weekly_counts = sorted(
            scored_df.groupBy("week_start").agg(*count_exprs).collect()
        ) or [(check.week_start, 0, 0)]

        checks = []
        for counts in weekly_counts:
            check = check.followed_by(
                batch, model.version, *counts, self.policy.retrain_recall
            )
            checks.append(
                check := check._replace(ends_batch=counts is weekly_counts[-1])
            )
            if check.failed_week and self.models.waits:
                break
        self.checks.append(
            create_local_df(self.spark, checks, CHECK_SCHEMA).coalesce(1), step
        )
        output_df = with_logged_at(
            scored_df.filter(col("week_start") <= check.decided_week)
        )
        self.decisions.append(
            output_df.withColumn(
                "explanation", explanation(model, self.policy.reasons)
            ),
            step,
        )
        return check

    def _last_check(self, step: int) -> RecallCheck:
        if step == 0:
            return RecallCheck(
                0, -1, _MIN_DATE, True, _MIN_DATE, self.models.first.version
            )
        return RecallCheck(
            *self.checks.read(since=step - 1, before=step)
            .orderBy(desc("check_no"))
            .first()
        )
