"""Result comparison helpers and slow but simple reference implementations of the forest computations."""

import itertools
import json
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Context, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flowwarden.features import FEATURES, HEADER_NAMES
from flowwarden.operators import joins, ordering, quantiles
from flowwarden.sources.tables import SCHEMAS
from flowwarden.statements import load_statement


def force_large_table_paths(monkeypatch) -> None:
    """Lower the size thresholds so small inputs exercise the multi-slice, multi-pass and shuffle join code paths."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "RUN_ROWS", 16)
    monkeypatch.setattr(ordering, "SLICE_ROWS", 5)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_OCTAVE", 1)
    monkeypatch.setattr(quantiles, "BUCKETS", 8)
    monkeypatch.setattr(quantiles, "STORED_CANDIDATES", 100)


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def stored_rows(output_dir: Path, name: str) -> list[dict]:
    return read_table_rows(f"{output_dir}/data", name)


def read_stored_report(output_dir: Path, name: str) -> dict:
    return json.loads((Path(output_dir) / "reports" / f"{name}.json").read_text())


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table)
    return pa.table(connection.sql(load_statement(name)))


def assert_matches_sql(actual_df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_reference_sql(name, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(rows(actual_df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine significant digits."""

    def sort_key(row: dict) -> tuple:
        floats = [
            f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
        ]
        return [
            repr(value) for value in row.values() if not isinstance(value, float)
        ], floats

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right and type(left) is type(right)

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert row.keys() == expected_row.keys() and all(
            values_match(row[c], expected_row[c]) for c in row
        ), (row, expected_row)


def start_of_week(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())


def rank_by_contribution(contributions: dict[str, float]) -> list[str]:
    return sorted(FEATURES, key=lambda name: -abs(round(contributions[name], 12)))


class ReferenceForest:
    """Evaluates a data directory's current model in plain Python, one row and one node at a time."""

    def __init__(self, data_dir: str) -> None:
        model = max(
            read_table_rows(data_dir, "model_registry"),
            key=lambda row: (row["deployed_at"], row["model_id"]),
        )
        self.fill = dict(zip(FEATURES, model["fill_values"], strict=True))
        self.trees = [
            t["nodes"]
            for t in read_table_rows(data_dir, "forest_trees")
            if t["model_id"] == model["model_id"]
        ]
        self._known_contributions = {}

    def filled(self, row: dict) -> dict:
        return {
            n: (
                float(row[n])
                if row[n] is not None and math.isfinite(row[n])
                else self.fill[n]
            )
            for n in FEATURES
        }

    def value(self, observed: dict) -> float:
        """Return the expected score given the observed features; other splits use a cover-weighted average."""

        def evaluate(nodes: list[dict], node: dict) -> float:
            if node["feature"] is None:
                return node["p_malicious"]
            left = nodes[node["left_child"]]
            right = nodes[node["right_child"]]
            if node["feature"] in observed:
                return evaluate(
                    nodes,
                    left if observed[node["feature"]] <= node["threshold"] else right,
                )
            return (
                sum(child["cover"] * evaluate(nodes, child) for child in (left, right))
                / node["cover"]
            )

        return sum(evaluate(nodes, nodes[0]) for nodes in self.trees) / len(self.trees)

    def score(self, row: dict) -> float:
        return self.value(self.filled(row))

    def contributions_by_definition(self, row: dict) -> dict[str, float]:
        """Compute Shapley values by brute force over all subsets of the features that the forest uses."""
        row = self.filled(row)
        used_features = sorted(
            {node["feature"] for nodes in self.trees for node in nodes} - {None}
        )
        return dict.fromkeys(FEATURES, 0.0) | _shapley(
            used_features, lambda subset: self.value({n: row[n] for n in subset})
        )

    def contributions(self, row: dict) -> dict[str, float]:
        """Compute the same Shapley values as a sum of per-leaf contributions, which is tractable for large forests."""
        row = self.filled(row)
        if (cache_key := tuple(row.values())) in self._known_contributions:
            return self._known_contributions[cache_key]
        totals = self._known_contributions[cache_key] = dict.fromkeys(FEATURES, 0.0)

        def visit(
            nodes: list[dict], node: dict, path: dict[str, tuple[bool, float]]
        ) -> None:
            if node["feature"] is None:
                weights = _shapley(
                    list(path),
                    lambda subset: math.prod(path[n][n not in subset] for n in path),
                )
                for name, weight in weights.items():
                    totals[name] += weight * node["p_malicious"] / len(self.trees)
                return
            name = node["feature"]
            on_path, cover_fraction = path.get(name, (True, 1.0))
            for child_key, is_left in (("left_child", True), ("right_child", False)):
                child = nodes[node[child_key]]
                child_on_path = on_path and (row[name] <= node["threshold"]) == is_left
                visit(
                    nodes,
                    child,
                    path
                    | {
                        name: (
                            child_on_path,
                            cover_fraction * child["cover"] / node["cover"],
                        )
                    },
                )

        for nodes in self.trees:
            visit(nodes, nodes[0], {})
        return totals

    def explanation(self, row: dict) -> str:
        values = self.filled(row)
        contributions = self.contributions(row)
        reasons = []
        for name in rank_by_contribution(contributions)[:3]:
            rounded = Decimal(values[name]).quantize(
                Decimal("0.1"), context=Context(400, ROUND_HALF_EVEN)
            )
            effect = "increased" if contributions[name] > 1e-12 else "decreased"
            reasons.append(
                f"{HEADER_NAMES[name].replace('_', ' ')}={rounded} {effect} risk"
            )
        return " | ".join(reasons)


def _shapley(players: list[str], value_fn) -> dict[str, float]:
    subsets = (
        frozenset(s)
        for size in range(len(players) + 1)
        for s in itertools.combinations(players, size)
    )
    values = {subset: value_fn(subset) for subset in subsets}
    return {
        player: sum(
            (values[subset | {player}] - values[subset])
            / (len(players) * math.comb(len(players) - 1, len(subset)))
            for subset in values
            if player not in subset
        )
        for player in players
    }
