"""Builders for small test input tables. All data, including the corrupted text, is synthetic."""

import hashlib
import json
import os
import random
import re
import time
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from math import inf, nan, nextafter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from flowwarden.features import FEATURES, HEADER_NAMES
from flowwarden.sources.tables import SCHEMAS

MODEL_TABLES = ("model_registry", "forest_trees")
HEADER = [*HEADER_NAMES.values(), "Label"]

# A Monday; on the following Sunday, DST skips 02:00 to 03:00 in the test session's time zone.
START = datetime(2025, 3, 3)

_NODES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "feature": pa.string(),
            "threshold": pa.float64(),
            "left_child": pa.int32(),
            "right_child": pa.int32(),
            "cover": pa.float64(),
            "p_malicious": pa.float64(),
        }
    )
)
_SCORES = [
    0.0,
    0.05,
    0.15,
    nextafter(0.15, 1),
    0.3,
    0.5,
    0.55,
    nextafter(0.75, 0),
    0.75,
    0.9,
    1.0,
    nan,
    None,
]
_RAW_LABELS = ["BENIGN"] * 6 + [
    "Flood",
    "Flood",
    "Scan",
    "Probe – ü",
    "benign",
    "BENIGN ",
    "",
    None,
]
_REASONS = [
    "Idle Mean=0.0 decreased risk",
    "Flow Bytes/s=-12.5 increased risk",
    "a|b (c)=3.0 increased risk",
    "Idle Mean=1.25 decreased risk",
    "Idle Mean=1.0 decreased risk\n",
    "Idle Mean=1.0 Increased risk",
    " Idle Mean=7.5 increased risk",
    "a=b=1.0 increased risk",
    "=1.0 increased risk",
    "",
]


def arrow_schema(table: str) -> pa.Schema:
    if table == "forest_trees":
        return pa.schema(
            {"tree_id": pa.int64(), "model_id": pa.int64(), "nodes": _NODES_ARROW_TYPE}
        )
    columns = SCHEMAS[table].replace("timestamp_ntz", "timestamp")
    columns = re.sub(r"array<(\w+)>", r"\1[]", columns)
    return pa.table(duckdb.connect().sql(f"CREATE TABLE t ({columns}); FROM t")).schema


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in the folder. Columns omitted from a row are null."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(name)), temp_path)
        temp_path.rename(table_dir / temp_path.name.removeprefix("."))
    return str(folder)


def backdate(paths: Iterable[Path], days: int = 30) -> None:
    """Backdate access and modification times to simulate files copied with their timestamps preserved."""
    for path in paths:
        os.utime(path, (time.time() - days * 86_400,) * 2)


def write_backfill(folder: Path, **tables: list[dict]) -> str:
    """Like `write_tables`, but backdate the new files by 30 days."""
    existing_files = set(Path(folder).glob("*/*.parquet"))
    write_tables(folder, **tables)
    backdate(set(Path(folder).glob("*/*.parquet")) - existing_files)
    return str(folder)


def features(default: float = 0, **overrides: float | None) -> dict:
    return dict.fromkeys(FEATURES, default) | overrides


def alert(alert_id: int, hours: float = 0, delay_hours: float = 0, **columns) -> dict:
    alert_ts = START + timedelta(hours=hours)
    timestamps = {
        "alert_ts": alert_ts,
        "received_ts": alert_ts + timedelta(hours=delay_hours),
    }
    return (
        {
            "alert_id": alert_id,
            "true_label": 1,
            "predicted_label": 1,
            "threat_score": 0.9,
        }
        | timestamps
        | columns
    )


def verdict(
    verdict_id: int, alert_id: int, label: str | None, hours: float = 0
) -> dict:
    decided_ts = START + timedelta(hours=hours)
    return {
        "verdict_id": verdict_id,
        "alert_id": alert_id,
        "verdict": label,
        "decided_ts": decided_ts,
    }


def leaf(p_malicious: float, cover: float = 1.0) -> list[dict]:
    return [{"cover": cover, "p_malicious": p_malicious}]


def split(
    feature: str, threshold: float, left: list[dict], right: list[dict]
) -> list[dict]:
    """Build a tree from two subtrees. The right one is stored first, since node order must not matter."""

    def shift_indices(nodes: list[dict], offset: int) -> list[dict]:
        child_keys = ("left_child", "right_child")
        return [
            node | {key: node[key] + offset for key in child_keys if key in node}
            for node in nodes
        ]

    cover = left[0]["cover"] + right[0]["cover"]
    root = {
        "feature": feature,
        "threshold": threshold,
        "left_child": 1 + len(right),
        "right_child": 1,
        "cover": cover,
        "p_malicious": sum(
            subtree[0]["cover"] * subtree[0]["p_malicious"] for subtree in (left, right)
        )
        / cover,
    }
    return [root, *shift_indices(right, 1), *shift_indices(left, 1 + len(right))]


def random_tree(
    rng: random.Random, depth: int, feature_names=FEATURES, stop_chance: float = 0.2
) -> list[dict]:
    """Build a tree of independent random splits, so features may repeat on a path and leaves may be unreachable."""
    if depth == 0 or rng.random() < stop_chance:
        return leaf(rng.choice([0, 0, 0.125, 0.5, 0.875, 1, 1]), rng.randint(1, 9))
    subtrees = [
        random_tree(rng, depth - 1, feature_names, stop_chance) for _ in range(2)
    ]
    return split(
        rng.choice(feature_names), rng.choice([-1, 0, 0.5, 1, 2, 2.5]), *subtrees
    )


def model_tables(
    *forests: list[list[dict]], fill_value: float = 1.0
) -> dict[str, list[dict]]:
    """Build the registry and tree tables. All forests share a deployment timestamp, so the last one is current."""
    registry, trees = [], []
    for model_id, forest in enumerate(forests, 1):
        registry.append(
            {
                "model_id": model_id,
                "model_name": f"forest-{model_id}",
                "trained_at": START - timedelta(days=model_id),
                "deployed_at": START,
                "fill_values": [fill_value * model_id] * len(FEATURES),
                "artifact": f"model {model_id}".encode(),
            }
        )
        trees += [
            {"tree_id": 1000 * model_id + i, "model_id": model_id, "nodes": n}
            for i, n in enumerate(forest)
        ]
    return {"model_registry": registry, "forest_trees": trees}


def version_of(model_id: int) -> str:
    return hashlib.sha256(f"model {model_id}".encode()).hexdigest()[:16]


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, boundary values, duplicates and hot keys."""
    rng = random.Random(seed)
    feature_subset = FEATURES[4:10]
    current = [random_tree(rng, 4, feature_subset, 0.05) for _ in range(3)] + [
        random_tree(rng, 8, FEATURES[:12], 0)
    ]
    previous = [
        leaf(0.5),
        split("idle_mean", 0, leaf(0.25, 3), leaf(0.25, 7)),
        random_tree(rng, 5, stop_chance=0),
    ]
    flows = _edge_case_flows(rng)
    return {
        **model_tables([leaf(0.75)], previous, current),
        "flows": flows,
        "labeled_flows": _edge_case_samples(rng),
        "flow_csv_lines": _edge_case_captures(rng),
        "alerts": _edge_case_alerts(rng),
        "analyst_verdicts": _edge_case_verdicts(rng),
        "decision_history": _edge_case_history(rng),
        "report_files": _edge_case_reports(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    time_of_day = rng.choice([0, 0, 2.5, 23.999999, rng.uniform(0, 24)])
    return START + timedelta(
        days=rng.choice([0, 1, 5, 6, 6, 6, 7, 8, 9, 13, 14, 30]), hours=time_of_day
    )


def _edge_case_flows(rng: random.Random) -> list[dict]:
    double_columns = {
        field.name for field in arrow_schema("flows") if field.type == pa.float64()
    }

    def random_value(name: str) -> float | None:
        edge_values = (
            [nan, inf, -inf, -0.0, 0.25, 0.35, -0.04, 1e30, rng.uniform(0, 3)]
            if name in double_columns
            else []
        )
        return rng.choice([-1, 0, 1, 2, 3, None, *edge_values])

    rows = [
        {name: random_value(name) for name in FEATURES}
        | {"idle_mean": rng.choice([None, nan])}
        for _ in range(120)
    ]
    rows += [
        features(1, idle_mean=None, flow_bytes_s=zero)
        for zero in (0.0, -0.0)
        for _ in range(30)
    ]
    return [
        row
        | {
            "flow_id": 7 * i - 100,
            "flow_ts": None if i % 17 == 0 else _random_timestamp(rng),
            "received_ts": _random_timestamp(rng),
            "raw_label": rng.choice(_RAW_LABELS),
        }
        for i, row in enumerate(rows)
    ]


def _edge_case_samples(rng: random.Random) -> list[dict]:
    values = [-1, -0.04, 0, 0.25, 0.35, 1, 2, 3]
    rows = [{name: rng.choice(values) for name in FEATURES} for _ in range(60)]
    rows += [features(1, idle_mean=3, flow_bytes_s=0.0)] * 23
    return [
        row | {"sample_id": 500 - 3 * i, "label": rng.choice([0, 1])}
        for i, row in enumerate(rows)
    ]


def _edge_case_captures(rng: random.Random) -> list[dict]:
    valid = [
        "0",
        "1",
        "-0",
        "+2",
        "3.",
        ".5",
        "1e2",
        "2.5E-1",
        "1e999",
        "",
        "NaN",
        "nan",
        "inf",
        "-Inf",
        "+INFINITY",
    ]
    malformed = [
        " 1",
        "1 ",
        "0x1F",
        "1.2.3",
        "--",
        "-nan",
        "1e",
        ".",
        "1d",
        "1f",
        "infinit",
        "٣",
        "1\u2028",
    ]

    def random_line(header: list[str]) -> str:
        fields = [
            rng.choice(_RAW_LABELS[:-1]) if name == "Label" else rng.choice(valid)
            for name in header
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(malformed)
        text = ",".join(fields)
        return rng.choice([text] * 10 + ["", text + ",", text[:20], ",".join(header)])

    shuffled = rng.sample([*HEADER, "Extra", ""], len(HEADER) + 2)
    headers = [
        HEADER,
        shuffled,
        [*HEADER, "Label", "Idle Mean"],
        [" Label", *HEADER[1:-1]],
        HEADER,
        [""],
    ]
    rows = []
    for file_id, (header, num_lines) in enumerate(
        zip(headers, [90, 25, 15, 4, 0, 2], strict=True)
    ):
        lines = [random_line(header) for _ in range(num_lines)]
        numbered_lines = enumerate([",".join(header), *lines, *lines[:5]])
        rows += [
            {"file_id": file_id, "line_no": 10 * file_id - 5 + 2 * i, "line": text}
            for i, text in numbered_lines
        ]
    return rng.sample(rows, len(rows))


def _edge_case_alerts(rng: random.Random) -> list[dict]:
    alerts = []
    for alert_id in range(-20, 280):
        score = rng.choice([*_SCORES, 0.3, 0.3, 0.3, rng.random(), rng.random()])
        true_label = {1.0: 1, 0.0: 0}.get(score, rng.choice([0, 1, 1, None]))
        alerts.append(
            {
                "alert_id": alert_id,
                "alert_ts": None if alert_id % 19 == 0 else _random_timestamp(rng),
                "received_ts": _random_timestamp(rng),
                "destination_port": rng.choice(
                    [443, 443, 443, 22, None, rng.randrange(30)]
                ),
                "true_label": true_label,
                "predicted_label": rng.choice([0, 1, 1, 1, None]),
                "threat_score": score,
                "explanation": rng.choice(
                    [None, "  ", *[" | ".join(rng.choices(_REASONS, k=3))] * 6]
                ),
            }
        )
    return alerts + rng.choices(alerts, k=30) + alerts[40:41] * 150


def _edge_case_verdicts(rng: random.Random) -> list[dict]:
    labels = [
        "malicious",
        "benign",
        " Benign ",
        "MALICIOUS",
        "\tbenign",
        "unsure",
        "",
        None,
    ]
    verdicts = [
        verdict(
            verdict_id,
            rng.choice([20, rng.randrange(-20, 300), rng.randrange(60)]),
            rng.choice(labels),
        )
        | {"decided_ts": _random_timestamp(rng)}
        for verdict_id in rng.sample(range(1000), 300)
    ]
    return verdicts + verdicts[:40]


def _edge_case_history(rng: random.Random) -> list[dict]:
    decisions = [
        {
            "run_id": rng.choice([4, 4, 5, 9]),
            "decision_id": rng.choice([rng.randrange(-2, 60)] * 20 + [2**40]),
            "logged_at_utc": rng.choice([START, _random_timestamp(rng)]),
            "threat_score": rng.choice(_SCORES),
            "predicted_label": rng.choice([0, 1, None]),
            "explanation": rng.choice([None, "", "   ", "\t", *[_REASONS[0]] * 6]),
            "routing_decision": rng.choice(
                ["auto_close", "human_review", "auto_escalate", "HUMAN_REVIEW", None]
            ),
            "model_version": rng.choice(
                [version_of(3), version_of(2), version_of(2).upper(), "", None]
            ),
        }
        for _ in range(150)
    ]
    return (
        decisions
        + decisions[:25]
        + [{"run_id": 2, "decision_id": 1, "logged_at_utc": START}] * 2
    )


def _edge_case_reports(rng: random.Random) -> list[dict]:
    def sample_fields(**fields) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.75}

    def random_rate() -> float:
        return rng.choice([0, 1, 0.75, 0.749, round(rng.random(), 3)])

    def random_evasion() -> dict:
        return rng.choice(
            [sample_fields(intensity=0.5, evasion_rate=random_rate())] * 3
            + [{"error": "nothing caught"}]
        )

    def random_report(kind: str) -> dict | list:
        indices = range(rng.randrange(4))
        if kind == "drift":
            periods = [
                sample_fields(
                    period=f"Month {i}",
                    accuracy=random_rate(),
                    recall_malicious=random_rate(),
                )
                for i in indices
            ]
            return rng.choice(
                [periods, sample_fields(target_features=["Idle Mean"], periods=periods)]
            )
        trials = [
            sample_fields(
                poison_fraction=rng.choice([0, 0.1, 0.1]),
                recall_malicious=random_rate(),
            )
            for _ in indices
        ]
        sweep = [random_evasion() for _ in indices]
        return sample_fields(
            evasion_attack_by_intensity=sweep,
            evasion_attack=random_evasion(),
            poisoning_attack=trials,
        )

    reports = []
    for report_id in range(160):
        kind = rng.choice(["drift", "robustness"])
        body = json.dumps(random_report(kind), indent=rng.choice([None, 2]))
        malformed = [
            None,
            "",
            " ",
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            body + body,
            f"{body},",
            "{'a': 1}",
        ]
        reports.append(
            {
                "report_id": report_id,
                "run_id": rng.choice([1, rng.randrange(60), rng.randrange(60)]),
                "kind": kind,
                "written_at": _random_timestamp(rng),
                "body": rng.choice(
                    [body, body, f"\n {body} \n", rng.choice(malformed)]
                ),
            }
        )
    return reports
