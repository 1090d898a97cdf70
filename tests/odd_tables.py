"""Edge-case rows to add to the input tables. All data, including corrupted text, is synthetic."""

import itertools
import math
from datetime import datetime, timedelta, timezone

import pyarrow as pa

from flowsift.catalog import FEATURES
from tests.support import read_table

NOON = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    1e9,
    -1e9,
    1.1e9,
    -1e300,
    5e-324,
    -7.25,
]

EDGE_CASE_LABELS = [
    *(
        None,
        "",
        " ",
        "0",
        "nan",
        "NaN",
        "null",
        "Unknown",
        "unknown",
        "benign",
        " BENIGN",
    ),
    *("Web Attack � XSS", "��", "DoS", "é" * 40, "é", "\U0001f600" * 35, "～"),
    *(
        "a,b",
        '"quoted"',
        '"',
        '""',
        "it's ${HOME}",
        "back\\slash\\",
        '\\"',
        "#hash",
        "\tpadded\t",
    ),
    *(
        "two\nlines",
        "\n",
        "carriage\rreturn",
        "both\r\nkinds",
        "ends in\r",
        "nul\x00byte",
        "Label",
    ),
]

EDGE_CASE_FIELDS = [
    *(
        b"7.",
        b".5",
        b"+3",
        b"-0",
        b" 12 ",
        b"1E+9",
        b"-2e10",
        b"1e999",
        b"1e-999",
        b"0012",
    ),
    *(
        b"",
        b" ",
        b".",
        b"-",
        b"1e",
        b"1d",
        b"2f",
        b"0x10",
        b"1_000",
        b"1 2",
        b"\t4",
        b'"5"',
    ),
    *(b"inf", b"-Infinity", b"+NAN", b"infinit"),
    *(b"6\xc2\x85", b"\xd9\xa3", b"9" * 400, b"\xe2\x82"),
]

EDGE_CASE_FILE_NAMES = [
    *(
        "_staging.csv",
        ".hidden.csv",
        "a[1]*{x,y}?.csv",
        "100%25 +sure#.csv",
        "at 10:30.csv",
    ),
    *("key=value.csv", "back\\slash.csv", "ünï çødé.csv"),
]


def build_edge_case_tables(data_dir):
    """Return the input tables modified with edge cases, keyed by table name."""
    files, lines = _make_captures()
    extra_rows = {
        "flows": _make_flows(read_table(data_dir, "flows").to_pylist()),
        "live_flows": _make_live_flows(read_table(data_dir, "live_flows").to_pylist()),
        "capture_files": files,
        "capture_lines": lines,
        "label_families": [{"label": "DoS", "family": "Flood"}],
        "detector_scores": _make_scores(),
        "training_runs": [
            {"run_id": -1, "class_names": ["A.b `c`", "Bot", "bot", "é, {x}=;"]}
        ],
        "classifier_logits": _make_logits(),
    }
    tables = {}
    for name, rows in extra_rows.items():
        table = read_table(data_dir, name)
        tables[name] = pa.concat_tables(
            [pa.Table.from_pylist(rows, table.schema), table]
        )

    # When creation times tie, the highest id is deployed. Negating the ids selects the oldest
    # bundle, which has only 26 features.
    for name in ("model_bundles", "model_layers", "forest_nodes"):
        table = read_table(data_dir, name)
        rows = [
            {**row, "model_id": -row["model_id"], "created_at": NOON}
            for row in table.to_pylist()
        ]
        if name == "forest_nodes":
            _corrupt_tree_splits(rows)
        tables[name] = pa.Table.from_pylist(rows[::-1], table.schema)
    return tables


def _corrupt_tree_splits(nodes):
    split_fields = itertools.cycle(["feature", "split_value", "left_no", "right_no"])
    for node, field in zip(nodes[::37], split_fields):
        node[field] = None


def _make_features(offset):
    return {
        name: EDGE_CASE_NUMBERS[(i + offset) % len(EDGE_CASE_NUMBERS)]
        for i, name in enumerate(FEATURES)
    }


def _make_flows(source_rows):
    benign = next(row for row in source_rows if row["label"] == "BENIGN")
    scan = next(row for row in source_rows if row["label"] == "PortScan")
    rows = (
        [benign] * 600
        + [scan] * 30
        + [{**benign, "dataset_year": 2019, "src_ip": None}]
    )
    rows += [
        {**scan, **_make_features(i), "label": label}
        for i, label in enumerate(EDGE_CASE_LABELS)
    ]
    rows += [{**benign, **_make_features(i)} for i in range(3)]
    rows += [
        {**scan, "label": "Benign", "src_ip": host}
        for host in (benign["src_ip"], "", None)
    ]
    rows += [{"dataset_year": 2018, "label": "Bot"}]
    return [{**row, "flow_id": -(2**63) + i} for i, row in enumerate(rows)]


def _make_live_flows(source_rows):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
    timestamps = [None, pre_epoch, NOON, NOON - timedelta(microseconds=1)]
    edge_case_rows = [
        {
            **source_rows[0],
            **_make_features(i),
            "flow_id": -i,
            "started_at": timestamps[i % len(timestamps)],
        }
        for i in range(len(EDGE_CASE_NUMBERS))
    ]
    return [source_rows[1]] * 100 + edge_case_rows * 2


def _make_captures():
    header = " Flow Duration,Label , Dst Port,Flow Duration,Label,,Note"
    edge_case_lines = [
        b"%b,Bot,80,1,Benign,,%b" % (field, field) for field in EDGE_CASE_FIELDS
    ]
    edge_case_lines += [
        b"",
        b" ",
        b",,,,,,",
        b",,,,,,,",
        b"5",
        b"5,Benign",
        b'1,"a,b",2',
        b"1, Bot,2",
    ]
    edge_case_lines += [
        b"1,Web Attack \x96 XSS,2",
        b"1,\xf0\x9f\x98,2",
        b"1,\xed\xa0\x80,2",
    ]
    edge_case_lines += [header.encode(), header.strip().encode()]
    valid_lines = [b"1,Bot,2", b"1,Bot,2", b"3,BENIGN,4"]
    deliveries = [
        ("fields.csv", 0, header, edge_case_lines),
        *((name, 0, header, valid_lines) for name in EDGE_CASE_FILE_NAMES),
        ("emptied.csv", -30, header, valid_lines),
        ("emptied.csv", 0, header, []),
        ("tied.csv", 0, header, valid_lines),
        ("tied.csv", 0, header, valid_lines[:1]),
        ("broken later.csv", -30, header, valid_lines),
        ("broken later.csv", 0, "Dst Port,label", valid_lines),
        ("blank header.csv", 0, "", [header.encode(), *valid_lines]),
        ("no header.csv", 0, None, [header.encode(), *valid_lines]),
        ("only label.csv", 0, "Label", [b"Bot", b"", b"Label", b"Bot,1"]),
    ]
    files = []
    lines = [{"file_id": 999, "line_no": 2, "line_bytes": b"1,of no known file"}]
    for file_id, (name, day_offset, file_header, content) in enumerate(deliveries, -5):
        delivery = {
            "file_id": file_id,
            "dataset_year": 2018,
            "file_name": name,
            "header": file_header,
        }
        files.append({**delivery, "delivered_at": NOON + timedelta(day_offset)})
        lines += [
            {**delivery, "line_no": line_no, "line_bytes": line}
            for line_no, line in enumerate(content, 2)
        ]
    return files, lines


def _make_scores():
    # With 1,001 benign rows every candidate percentile falls exactly on a score.
    exact_rank = [(1, "Benign", i / 7, i / 4000) for i in range(1001)]
    exact_rank += [(1, "Web Attack", 120.0 + i, 0.9) for i in range(200)]
    exact_rank += [
        (1, label, 500.0, 0.05 * (i % 20)) for i, label in enumerate(EDGE_CASE_LABELS)
    ]
    tied = [(2, "BENIGN", 0.0, 0.0)] * 50 + [(2, "DoS", 1.0, 1.0)] * 50
    singletons = [
        (3, "Benign", -0.0, 0.5),
        (4, "a Web Attack?", 2.0, 0.5),
        (5, None, 1.0, 1.0),
    ]
    invalid = [(2, "Benign", value, 0.5) for value in EDGE_CASE_NUMBERS[:4]]
    invalid += [(2, "DoS", 0.5, value) for value in EDGE_CASE_NUMBERS[:4]]
    negative = [(-6, "Benign", -3.0 * i, -0.1 * i) for i in range(20)]
    negative += [(-6, "Bot", 1e12, 7.0)] * 9
    rows = exact_rank + tied + singletons + invalid + negative
    return [
        dict(zip(("score_id", "run_id", "label", "ae_mse", "rf_proba"), (-i, *row)))
        for i, row in enumerate(rows)
    ]


def _make_logits():
    rows = [
        *((-1, 1, [1000.0, 0.0, 1000.0, -1000.0]), (-1, 2, [0.0, -0.0, 0.0, -700.0])),
        *((-1, 1, [-0.0, 0.0, -1.0, -1.0]), (-1, 2, [1.0, 2.0, 3.0, 3.0])),
        *((-1, class_no, [1.0, 2.0, 3.0, 4.0]) for class_no in (None, -1, 4)),
        *((-1, 0, logits) for logits in (None, [], [1.0], [1.0] * 5)),
        *((-1, 0, [1.0, value, 2.0, 3.0]) for value in EDGE_CASE_NUMBERS[:4]),
        (-2, 0, [1.0, 2.0]),
    ]
    return [
        dict(zip(("sample_id", "run_id", "class_no", "logits"), (-i, *row)))
        for i, row in enumerate(rows)
    ]
