"""Generate a small test dataset. All text is synthetic, and much of it is deliberately malformed."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC_WORDS = [
    "river boat harbour sail anchor tide 港口 море".split(),
    "oven flour butter bake crust yeast 面包 хлеб".split(),
    "orbit comet planet lens star moon 星空 луна".split(),
]
EDGE_CASE_WORDS = [
    "a,b",
    "(boat)",
    "3,4",
    "3",
    "()",
    ",",
    "|",
    "the,",
    "É",
    "e\u0301",
    "İz",
    "ΟΔΟΣ",
    "😀",
    "～",
    "\\n",
]
NOISE_WORDS = [*EDGE_CASE_WORDS, "The", "of", "Boat", "FILLER"]

EDGE_CASE_LINES = [
    None,
    "",
    "12",
    "12 ",
    "12 \t",
    " 12 boat",
    "id text",
    "1.5 boat",
    "1e3 boat",
    "١٢ boat",
    "\u200b13 boat",
    "-3 boat",
    "-9223372036854775809 boat",
    "9223372036854775808 boat",
    "9223372036854775807 comet comet",
    "-0 oven",
    "+7\tRiver  boat\tsail ",
    "0000000000000000000000007 River  boat\tsail ",
    "\x017\x1f tide",
    "20 \x0c",
    "21 the OF and",
    "22 unheard-of",
    "23 star\u3000moon star\u00a0moon star\x0bmoon star\x1cmoon",
    "24 " + "yeast " * 3000,
    '25  "quoted" it\'s ' + " ".join(EDGE_CASE_WORDS),
]
STOP_WORD_LINES = [None, "", "  |Filler\tunused", "\x01||bar", "x|y THE", "filler"]
EDGE_CASE_FILES = [
    None,
    "",
    "a b ? !",
    "Boat, boat!\r\nIt's x_1 42 e\u0301e\u0301 co-op ²³ İz\n",
    "moon moon",
    "moon moon",
]

FIRST_ARRIVAL = datetime(2024, 3, 4, tzinfo=timezone.utc)
DELAYS = [
    timedelta(0),
    timedelta(minutes=50),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
]
DELAYS += [timedelta(days=9), timedelta(hours=-3), None]

# Name, algorithm, k, doc_concentration, topic_concentration and terms.
MODELS = [
    (
        "em_current",
        "em",
        3,
        2.0,
        1.1,
        [*TOPIC_WORDS[0], *TOPIC_WORDS[1], *TOPIC_WORDS[2], "a,b", "the", "é", "Boat"],
    ),
    ("em_previous", "EM", 2, 7.25, 1.5, [*TOPIC_WORDS[2], *TOPIC_WORDS[0][:5], "gone"]),
    (
        "online_current",
        "Online",
        4,
        1.5,
        1.1,
        [*TOPIC_WORDS[1], *TOPIC_WORDS[0], "gone"],
    ),
    ("em_broken", "em", 2, 5.0, 5.0, TOPIC_WORDS[0]),
]
EDGE_CASE_VOCABULARY_LINES = [
    None,
    "",
    "lonely",
    " 3",
    "tide x",
    "sail -1",
    "far 999",
    "😀 002 more",
    "gap  1",
    "boat 1",
]

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
MOMENT = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "corpus_lines": dict(line_id=LONG, corpus_dir=TEXT, file_name=TEXT, raw_line=TEXT),
    "incoming_lines": dict(
        line_id=LONG, feed=TEXT, written_at=MOMENT, arrived_at=MOMENT, raw_line=TEXT
    ),
    "stopword_lines": dict(line_no=LONG, raw_line=TEXT),
    "text_files": dict(file_path=TEXT, content=TEXT),
    "documents": dict(doc_id=LONG, text=TEXT, lang=TEXT),
    "model_docs": dict(
        did=LONG,
        term_indices=pa.list_(INT),
        term_counts=pa.list_(LONG),
        topic_counts=pa.list_(DOUBLE),
    ),
    "model_terms": dict(model_name=TEXT, term_index=INT, topic_counts=pa.list_(DOUBLE)),
    "vocab_lines": dict(model_name=TEXT, line_no=LONG, raw_line=TEXT),
    "saved_models": dict(
        model_name=TEXT,
        algorithm=TEXT,
        k=INT,
        vocab_size=INT,
        doc_concentration=DOUBLE,
        topic_concentration=DOUBLE,
        iterations=INT,
        corpus_size=LONG,
        saved_at=MOMENT,
    ),
}


def generate_topic_text(rng, topic, noise=2):
    """Generate text from one topic's words, followed by `noise` random noise words."""
    return " ".join(
        rng.choices(TOPIC_WORDS[topic], range(8, 0, -1), k=rng.randint(8, 20))
        + rng.choices(NOISE_WORDS, k=noise)
    )


def _corpus_lines(rng):
    """Build corpus rows where a third of the lines have placeholder ID 0 and one directory has no valid lines."""
    lines = EDGE_CASE_LINES + [
        f"{0 if n >= 60 else 100 + n} {generate_topic_text(rng, n % 3)}"
        for n in range(100)
    ]
    rows = [
        (n * 1000, f"folder{n % 4}", f"part-{n % 3}.txt", line)
        for n, line in enumerate(lines + lines[-2:], -5)
    ]
    return [*rows, (10**12, "unreadable", "part-0.txt", None)]


def _make_incoming_lines(rng):
    """Build incoming rows with out-of-order records, duplicates and skew.

    IDs repeat with older or tied timestamps, one day has only out-of-vocabulary words,
    and a third of the rows are duplicates of a single line.
    """
    rows = []
    for n, line in enumerate(
        EDGE_CASE_LINES
        + [f"{150 + n % 25} {generate_topic_text(rng, n % 3)}" for n in range(40)]
    ):
        arrived_at = FIRST_ARRIVAL + timedelta(hours=n)
        delay = DELAYS[n % len(DELAYS)]
        written_at = None if delay is None else arrived_at - delay
        rows.append((n, [None, "north", "south"][n % 3], written_at, arrived_at, line))
    later_ts = FIRST_ARRIVAL + timedelta(days=5)
    rows.append((90, "quiet", later_ts, later_ts, "300 unheard-of"))
    rows += [
        (n, "north", later_ts, later_ts + timedelta(days=1), f"301 {word}")
        for n, word in ((92, "oven"), (91, "boat"))
    ]
    return rows + [rows[0], rows[6]] + [rows[40]] * 35


def _make_model_docs(rng):
    rows = []
    for doc_id in range(120):
        indices = sorted(rng.sample(range(24), rng.randint(1, 9)))
        rows.append(
            (
                doc_id,
                indices,
                [rng.randint(1, 5) for _ in indices],
                [rng.uniform(0.01, 9) for _ in range(3)],
            )
        )
    tied_rows = [
        (501, [3], [10**10], [2.0, 2.0, 2.0]),
        (2**63 - 1, [0, 27], [1, 1], [1e-9, 1.0, 1.0]),
    ]
    return [*rows, (500, *rows[0][1:]), *tied_rows]


def _make_model_tables(rng):
    tables = {
        "saved_models": [],
        "model_terms": [("unlisted", 0, [1.0, 2.0])],
        "vocab_lines": [("unlisted", 1, "a 0")],
    }
    for name, algorithm, k, alpha, eta, terms in MODELS:
        tables["saved_models"].append(
            (name, algorithm, k, len(terms), alpha, eta, 30, 500, FIRST_ARRIVAL)
        )
        for index in range(len(terms) - (2 if name == "em_broken" else 0)):
            counts = [
                (
                    rng.choice([40.0, 75.5])
                    if topic == index // 8
                    else rng.uniform(1e-6, 3)
                )
                for topic in range(k)
            ]
            tables["model_terms"].append(
                (
                    name,
                    index,
                    [count * 1e-7 for count in counts] if index == 7 else counts,
                )
            )
        lines = [
            f"{term.replace(',', ' ')} {index}" for index, term in enumerate(terms)
        ] + EDGE_CASE_VOCABULARY_LINES
        tables["vocab_lines"] += [
            (name, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    tables["saved_models"].append(
        ("settings_only", "Gibbs", 2, 5, 2.0, 2.0, 1, 1, FIRST_ARRIVAL)
    )
    return tables


def _make_text_tables(rng):
    texts = EDGE_CASE_FILES + [
        generate_topic_text(rng, n % 3).replace(" ", "\n", 2) for n in range(45)
    ]
    documents = [
        (n, text, ["en", "en", "EN", None, "../a b=c", ""][n % 6])
        for n, text in enumerate(texts)
    ]
    return {
        "corpus_lines": _corpus_lines(rng),
        "incoming_lines": _make_incoming_lines(rng),
        "stopword_lines": list(enumerate(STOP_WORD_LINES)),
        "text_files": [
            (f"folder{n % 2}/{n}.txt", text) for n, text in enumerate(texts)
        ],
        "documents": [*documents, (-1, "moon", "(none)"), (-2, "the of", "wordless")],
        "model_docs": _make_model_docs(rng),
    }


def write_small_tables(output_dir, models_only=False):
    """Write each table as Parquet in random row order and return the output directory path."""
    rng = random.Random(7)
    tables = _make_model_tables(rng) | ({} if models_only else _make_text_tables(rng))
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
