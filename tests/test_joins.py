import pytest

from flowwarden.operators import joins


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_lookup_join_matches_all_rows_with_or_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "RUN_ROWS", 1_000)
    lines_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS file_id", "id - 9000 AS line_no"
    )
    lookup_df = spark.range(50).selectExpr("id AS file_id", "2 * id AS width")
    joined_df = joins.join_lookup(lines_df, lookup_df, ["file_id"], "line_no")
    assert joined_df.columns == ["file_id", "line_no", "width"]
    assert (
        joined_df.count()
        == joined_df.filter("width = 2 * file_id").distinct().count()
        == 30_000
    )
