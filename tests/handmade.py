"""Small test tables covering edge cases. All payers, codes and malformed files are synthetic."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planlabel.schema import (
    CONDITIONS,
    CONDITIONS_PA,
    CONDITIONS_ST,
    COVERED,
    NOT_COVERED,
    TRAINING_CLASSES,
)
from planlabel.sources.tables import SCHEMAS

PAYERS = [
    "Alder Health",
    "Birch Santé",
    "alder health ",
    'Cedar, "the" Plan',
    None,
    "N/A",
    " ",
]
STATES = ["Northland", "Southland", "Eastmark", None, "null"]
ACRONYMS = [
    *(
        "PA",
        " pa ",
        "PA-2",
        "PA2",
        "PA_X",
        "éPA",
        "PA٣",
        "ＰＡ",
        "PAST",
        "Prior Auth",
        "PA, ST1",
        "B/D PA\nST",
    ),
    *(
        "ST",
        "St.",
        "DST",
        "ST_1",
        "1st",
        "step-therapy",
        "QL",
        "maß",
        "\u00a0",
        "NA",
        "",
        None,
        "PA " + "x" * 70,
    ),
]
STATUSES = [
    *(
        "Covered",
        "\tcovered\u00a0",
        "Y",
        "Part B\nCovered",
        "Covered (see notes)",
        "covered nothing",
        "No",
        " n/a",
    ),
    *(
        "Not Covered",
        "not covered, PA",
        "Covered with Condition",
        "COVERAGE WITH CONDITIONS",
        "conditional",
    ),
    *(
        "Covered  with Condition",
        "step therapy and prior auth",
        "ST",
        "NAN",
        "  ",
        "?" * 90,
        "n/a",
        "",
        None,
    ),
]
TEXTS = [
    "Prior approval is needed before the first fill.",
    "Try a first-line drug; step step step.",
    "$0 copay (mail) *** c.pay",
    'A "quoted" line,\r\nand another\\',
    "Información del médico: 5 µg",
    "a I the of",
    "long " * 3000 + "approval",
    " ",
    "None",
    None,
]
STOP_WORDS = ["a", "and", "before", "is", "of", "the"]

# Acronyms, vocabulary and record count for each training class.
TRAINING_CLASS_SPECS = {
    CONDITIONS: (["QL", "AL"], "quantity limit monthly cap age band", 36),
    CONDITIONS_PA: (["PA", " pa "], "prior approval clinic records sent ahead", 18),
    CONDITIONS_ST: (["ST", "DST"], "step first line drug tried failed", 12),
    COVERED: (["T1", "G"], "generic tier lowest copay preferred paid", 30),
    NOT_COVERED: (["NC"], "excluded never listed member pays all", 4),
}

HEADER = "PAYER NAME,STATE NAME,Acronym,EXPANSION,Explanation,Coverage Status"
SHEETS = [
    f"{HEADER}\nAlder,North,PA,Prior,Ask first,Covered with Condition\nAlder,North,007,x,,Yes\n".encode(),
    f'\ufeff{HEADER}\r\n\r\nBirch,South,ST,"Step, ""one""","Two\r\nlines",No\r\n,,,,,\r\nBirch,South\r\n'.encode(),
    " coverage status ,Notes,,Unnamed: 3,ACRONYMS\nCovered,it’s fine,x,y, dst \nCovered,NA,,,QL\n".encode(
        "cp1252"
    ),
    "EXPANSION,Coverage status\nCafé \x81,conditional\nn/a, n/a\n".encode("latin-1"),
    f"{HEADER}\n".encode(),
    b"",
    b"\n\r\n",
    b"Acronym,Status\nPA,Covered\n",
    b"Coverage Status,COVERAGE STATUS\nYes,No\n",
    b"Acronym,Coverage Status\nPA,Covered,spill\n",
    b'Acronym,Coverage Status\nPA,"Covered, but the upload was cu',
    b'"Coverage Status",Acronym\n"Yes"sir,5" tall\nY,lone\rreturn\n   \n""',
]

START = datetime(2026, 1, 31, 23, 30)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write tuples to a Parquet file using the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _random_inputs(rng: random.Random, acronym: str | None) -> tuple:
    return (
        rng.choice(PAYERS),
        rng.choice(STATES),
        acronym,
        rng.choice(TEXTS),
        rng.choice(TEXTS),
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(days=rng.choice([0, 1, 2, 40]))


def raw_codes() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (
            record_id,
            *_random_inputs(rng, acronym),
            status,
            None,
            rng.choice([_random_timestamp(rng), None]),
            _random_timestamp(rng),
        )
        for record_id, (acronym, status) in enumerate(
            itertools.product(ACRONYMS, STATUSES), 1
        )
    ]
    return rows + rows[:3] + rows[220:223]


def labelled_codes() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for label, (acronyms, vocabulary, record_count) in TRAINING_CLASS_SPECS.items():
        for _ in range(record_count):
            expansion, explanation = (
                " ".join(rng.sample(vocabulary.split(), word_count))
                for word_count in (2, 4)
            )
            payer_and_state = rng.choice(PAYERS[:4]), rng.choice(STATES[:3])
            rows.append(
                (*payer_and_state, rng.choice(acronyms), expansion, explanation, label)
            )
    rows += [rows[40]] * 8
    rows += [("Alder Health", "Northland", "maß", text, "a", COVERED) for text in TEXTS]
    rows += [
        ("Alder Health", None, "NA", "generic", "tier", label)
        for label in (" Covered", "covered", None, COVERED)
    ]
    return [(index * 7, *row) for index, row in enumerate(rows)]


def score_requests() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (request_id, *_random_inputs(rng, acronym), _random_timestamp(rng))
        for request_id, acronym in enumerate(ACRONYMS * 2)
    ]
    return [*rows, *rows[:4], (99, None, None, "unseen", None, None, START)]


def score_batches() -> list[tuple]:
    codes = [
        ("PA", "Prior approval", None),
        None,
        (None, "x", "y"),
        (" pa ", None, TEXTS[4]),
        ("st", TEXTS[3], "step"),
    ]
    batches = [codes, codes[:1] * 3, [], None, codes[1:3]]
    return [
        (batch_id, PAYERS[batch_id], STATES[batch_id], batch, START)
        for batch_id, batch in enumerate(batches)
    ]


def prediction_log() -> list[tuple]:
    rng = random.Random(4)
    rows = [
        (1, 1, "test", None, COVERED, None, START),
        (2, 1, "train", COVERED, COVERED, 95.0, START),
    ]
    rows += [(3, 1, "test", "macro avg", "(odd) label", None, START)] * 2
    for evaluation_id, accuracy_by_split in enumerate(
        [(1.0, 1.0), (1.0, 0.6), (0.5, 0.7), (0.8, 0.4)], 4
    ):
        for record_id in range(60):
            actual = rng.choice(TRAINING_CLASSES[evaluation_id % 3 :])
            random_label = rng.choice(
                [*TRAINING_CLASSES, None, "Covered with Condition"]
            )
            predicted = (
                actual
                if rng.random() < accuracy_by_split[record_id % 2]
                else random_label
            )
            confidence = rng.choice([None, 0.0, 60.0, 60.5, 70.0, 95.0, 100.0])
            split = ("train", "test")[record_id % 2]
            rows.append(
                (
                    evaluation_id,
                    record_id,
                    split,
                    actual,
                    predicted,
                    confidence,
                    _random_timestamp(rng),
                )
            )
    return rows


def candidate_fits() -> list[tuple]:
    fits_by_run = {
        1: [
            (2, [0.9, 0.8], 0.9, 0.88),
            (1, [0.7, None], 0.99, 0.88),
            (1, [], 0.9, 0.88),
            (3, None, None, None),
        ],
        2: [(1, None, None, None)],
        3: [(1, [0.5], 0.8, 0.5)],
        4: [(1, [0.9, 0.9], None, 0.9)],
        5: [(1, [0.9, 0.95, 1.0], 0.95, 0.93), (2, [0.9], 0.9, 0.0)],
    }
    fits = [
        (run_id, *fit) for run_id, run_fits in fits_by_run.items() for fit in run_fits
    ]
    return [
        (
            fit_id,
            run_id,
            START - timedelta(days=run_id // 2),
            order,
            f"Model {order}",
            80,
            20,
            cv_scores,
            train_score,
            test_score,
            test_score,
        )
        for fit_id, (run_id, order, cv_scores, train_score, test_score) in enumerate(
            fits
        )
    ]


def saved_models() -> list[tuple]:
    metrics = ("Logistic Regression", 0.9, 0.91, None, None, 1.5, "WELL-FITTED")
    return [
        (
            7,
            "LogisticRegression",
            list(TRAINING_CLASSES),
            [0.0, 0.5, 0.5, -1.0, 0.2],
            metrics,
            START,
        ),
        (2, "LogisticRegression", [COVERED, NOT_COVERED], [0.1, 0.0], metrics, START),
    ]


def saved_features() -> list[tuple]:
    """Return feature rows with kinds interleaved across slots and one token that is both a term and an acronym."""
    rng = random.Random(5)
    tokens = [
        *(
            ("acronym", "PA"),
            ("term", "step step"),
            ("payer_name", "Alder Health"),
            ("term", "approval"),
        ),
        *(
            ("state_name", "null"),
            ("term", "prior approval"),
            ("acronym", "MASS"),
            ("term", "µg"),
            ("term", "none"),
        ),
        *(
            ("acronym", "ST"),
            ("term", "step"),
            ("acronym", "step"),
            ("acronym", ""),
            ("term", "needed first"),
        ),
    ]
    return [
        (
            version,
            slot,
            kind,
            token,
            1 + slot / 4 if kind == "term" else 1.0,
            [rng.gauss(0, 3) for _ in classes],
        )
        for version, _, classes, *_ in saved_models()
        for slot, (kind, token) in enumerate(tokens[: version * 2])
    ]


def rule_phrases() -> list[tuple]:
    phrases_by_flag = {
        "APPROVAL": [
            "Approval ",
            "approval",
            "prior approval",
            "approv",
            None,
            "",
            "step",
        ],
        "STEP": ["step", "step step", "first-line", "first line"],
        "SYMBOLS": [
            "$0",
            "(mail)",
            "***",
            "*",
            "c.pay",
            "co.ay",
            "another\\",
            '"quoted"',
            "\\E",
        ],
        "ACCENTS": ["INFORMACIÓN", "informaci", "µg", "none"],
    }
    return [
        (flag, phrase)
        for flag, phrases in phrases_by_flag.items()
        for phrase in phrases
    ]


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    return {
        "raw_codes": raw_codes(),
        "code_files": [
            (file_id, "codes 2026.csv", START, content)
            for file_id, content in enumerate(SHEETS, 1)
        ],
        "labelled_codes": labelled_codes(),
        "score_requests": score_requests(),
        "score_batches": score_batches(),
        "prediction_log": prediction_log(),
        "candidate_fits": candidate_fits(),
        "saved_models": saved_models(),
        "saved_features": saved_features(),
        "stop_words": [(word,) for word in STOP_WORDS],
        "rule_phrases": rule_phrases(),
    }
