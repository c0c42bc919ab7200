"""Stage 3: generate a human-readable explanation for every prediction."""

from pyspark.sql import DataFrame

from flowwarden.operators.routing import top_alerts_by_urgency
from flowwarden.operators.scoring import score
from flowwarden.policy import DEFAULT_POLICY
from flowwarden.sources.models import StoredModel
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records


def explain(
    samples_df: DataFrame,
    model: StoredModel,
    workspace: Workspace,
    num_reasons: int = DEFAULT_POLICY.reasons,
) -> DataFrame:
    """Write the samples with scores and explanations to `explained_predictions`, and report the top-scoring ones."""
    explained_df = workspace.write_table(
        "explained_predictions", score(samples_df, model, num_reasons)
    )
    workspace.write_report(
        "top_predictions",
        {"predictions": records(top_alerts_by_urgency(explained_df, key="sample_id"))},
    )
    return explained_df
