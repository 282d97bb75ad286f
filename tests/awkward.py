"""Small tables of edge-case rows. All texts, including the corrupted ones, are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodmill.sources.tables import SCHEMAS

TEXTS = [
    "",
    " ",
    "NULL",
    "good morning everyone!",
    "Good morning everyone!",
    " good morning everyone! ",
    "@Ann @ann @bo_1 mail@example.org lone @ and # #Tag #tag #café happy",
    "see http://example.org/a#b/c HTTP://X www.example.org http xhttpy\x0bgreat",
    "a <b>lost</b> bad < open",
    "x <i\n>awful</i>\r<u>\x85</u>\u2028<p> sad \u2029 > end",
    "aaa aaaaa OOOooo 1000 ____ !!!! ééé gooood",
    "not against no don't isn't the &amp; NOT",
    'He said "hi, you", ok',
    '"',
    '""quoted"" \\" back\\slash\\',
    "line one\nline two\r\nline three\rterrible\n",
    "\rstarts with a return",
    "\ttabbed\tgreat\t",
    '\x00nul, "inside" \x00',
    "\ufeffmarked awesome",
    "#comment-like, great",
    "İstanbul \u212aind да 今日 \U0001f600\U0001f600\U0001f600 ｏｋ",
    "\U0001f622" * 20,
    "\U0001f622" * 21,
    "zzqx qqzx zzqx",
    "the a of",
    "great great great bad zzqx " * 400,
]
SKEWED_TEXT = "what a great day #viral @everyone"
LABELS = ["0", "1"] * 8 + [
    " 1.0 ",
    "0.0",
    "1.00",
    "\t1",
    "+1",
    "4",
    "-.5",
    "1e1",
    "NaN",
    "1d",
    "",
    None,
    'ok", 1',
]
MODELS = ["logreg", "randforest", "svc"] * 3 + ["Zeta/old=1", ""]
START = datetime(2024, 2, 28, 23, 50, tzinfo=UTC)
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    *(
        START + timedelta(seconds=seconds)
        for seconds in (0, 59.999999, 60, 360, 660.000001, 700, 4300, 90000, 90300)
    ),
]

_rng = random.Random(7)


def _random_text(nullable: bool = True) -> str | None:
    return (
        SKEWED_TEXT if _rng.random() < 1 / 3 else _rng.choice(TEXTS + [None] * nullable)
    )


def _random_log_row() -> tuple:
    prediction = _rng.choice([0.0, 1.0] * 6 + [None, 0.5, math.nan])
    return (
        _rng.choice(MODELS),
        _rng.choice([*TIMESTAMPS, None]),
        _random_text(),
        prediction,
    )


def _make_holdout_rows() -> list[tuple]:
    score_generators = {
        ("logreg", 1): lambda: _rng.choice(
            [_rng.random(), None, math.nan, math.inf, -math.inf, 0.25]
        ),
        ("logreg", 2): lambda: 0.5,
        ("logreg", 3): lambda: 0.5,
        ("svc", 1): lambda: _rng.choice(
            [0.0, -0.0, 1e300, -1e300, 5e-324, _rng.gauss(0, 1)]
        ),
        ("svc", 2): lambda: 0.5 + _rng.randrange(40) * 1e-15,
        ("svc", 3): lambda: None,
    }
    labels = [0.0, 1.0] * 4 + [None, 2.0]
    rows = [
        (
            i,
            *candidate,
            i % 3,
            generate_score(),
            _rng.choice(labels),
            _rng.choice(labels),
        )
        for candidate, generate_score in score_generators.items()
        for i in range(90)
    ]
    rows += [(i, "randforest", 1, i % 2, i / 10, 0.0, 0.0) for i in range(10)]
    rows += [(i, "randforest", 2, i // 5, i / 10, 0.0, float(i > 2)) for i in range(10)]
    return rows


_post_texts = TEXTS + [_random_text(False) for _ in range(60)]
_posts = [(i, _rng.choice(TIMESTAMPS), text) for i, text in enumerate(_post_texts)]
_review_folders = ["train/pos", "train/neg", "test/pos", "test/neg"]
_edge_case_paths = [
    *(
        "train/pos/_x",
        "test/neg/.y",
        "test/neg/..",
        "train/neg/a b%20+:é.gz",
        "train/pos/1.txt\n",
    ),
    *(
        "Train/pos/1",
        "train/pos/deeper/1",
        "train/pos/",
        "test/1",
        "../up",
        "train/pos_old/1",
        "",
    ),
]
_line_ends = ["\t0", "\t1", "1", "  0", "\t7", "\t1 ", "", "\t\u0661", "\t1\n"]

TABLES = {
    "tweets": [
        (3 * i - 9, _rng.choice([0, 1] * 4 + [None, -1, 4]), text)
        for i, text in enumerate([*TEXTS, None, *(_random_text() for _ in range(60))])
    ],
    "movie_reviews": [
        (f"{_review_folders[i % 4]}/{i}.txt", text) for i, text in enumerate(TEXTS)
    ]
    + [(path, "oddly named, but good") for path in _edge_case_paths],
    "review_lines": [
        (
            2 * i,
            _rng.choice(["films", "phones", "a/b=c", ""]),
            text + _line_ends[i % len(_line_ends)],
        )
        for i, text in enumerate([*TEXTS, ""] * 4)
    ],
    "labelled_texts": [
        (
            5 * i,
            _rng.choice(["train", "test"] * 5 + ["Train"]),
            text,
            _rng.choice(LABELS),
        )
        for i, text in enumerate(
            [*TEXTS * 3, None, *(_random_text() for _ in range(120))]
        )
    ],
    "stream_lines": _posts + _posts[::4] + [_posts[-1]] * 40,
    "prediction_log": [_random_log_row() for _ in range(400)],
    "hand_labels": [(*_random_log_row(), _rng.choice(LABELS)) for _ in range(200)],
    "holdout_scores": _make_holdout_rows(),
}


def write_data_folder(
    output_dir: Path, template_dir: str, overrides: Mapping[str, Sequence[tuple]]
) -> str:
    """Copy the template's tables to ``output_dir``, replacing the rows of those in ``overrides``. Return the path."""
    for name in SCHEMAS:
        table = pq.read_table(f"{template_dir}/{name}.parquet")
        if name in overrides:
            table = pa.Table.from_pylist(
                [dict(zip(table.column_names, row)) for row in overrides[name]],
                table.schema,
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
