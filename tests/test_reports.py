"""Tests for JSON validation of report bodies. The malformed bodies are synthetic."""

import json

import pytest

from flowwarden.operators.reports import parse_reports
from flowwarden.sources.tables import create_local_df

PERIODS = [
    {"period": "Month 0", "drift_level": 0.0, "recall_malicious": 0.9},
    {"accuracy": 1, "f1_malicious": 0.5},
]
DOCUMENTS = [
    PERIODS,
    {"target_features": ["Idle Mean"], "periods": PERIODS},
    {
        "evasion_attack": {"error": "none"},
        "poisoning_attack": [{"poison_fraction": 0.1, "n_labels_flipped": 3}],
    },
]


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("document", DOCUMENTS)
def test_truncated_json_or_trailing_data_is_invalid(spark, document):
    texts = [json.dumps(document, indent=indent) + "\n" for indent in (None, 2)]
    bodies = [text[:length] for text in texts for length in range(len(text) + 1)]
    bodies += [
        text + suffix
        for text in texts
        for suffix in ("}", "]", ",", "1", " ", text, ',"more":1')
    ]

    reports_df = create_local_df(spark, enumerate(bodies), "report_id int, body string")
    valid_bodies = {
        bodies[row.report_id]
        for row in parse_reports(reports_df).filter("valid").collect()
    }
    assert valid_bodies == set(filter(is_json, bodies))
