"""Small synthetic test tables that cover edge cases.

Texts and file lines are deliberately malformed, and one post, one author and one run are hot keys.
"""

import random
from datetime import datetime, timedelta

_random = random.Random(7)
START = datetime(2024, 3, 9, 20)

NEUTRAL_WORDS = [
    prefix + suffix for prefix in ("ba", "ke", "lo", "mu", "ri") for suffix in "ntxp"
]
NOUN_FORMS = "cat cats mice wolves boxes women cities axes glasses us needs".split()
POSITIVE_VALENCES = {
    "nice": 1.9,
    "tidy": 1.7,
    "great": 3.1,
    "kind": 2.4,
    "kiss": 1.8,
    "yeah": 1.2,
}
NEGATIVE_VALENCES = {
    "awful": -2.9,
    "bad": -2.5,
    "bomb": -2.2,
    "death": -2.9,
    "no": -1.2,
    "ass": -2.5,
}
CONTEXT_WORDS = (
    "very so slightly not never isn't but yet this the a of at least right sort fairly u would"
).split() + [
    "kind of",
    "never so",
    "kiss of death",
    "the bomb",
    "at least",
    "bad ass",
    "sort of",
]
NOISE_TOKENS = [
    *"https://x.example/a?b www.y.example awwww http @josé_1 a@b.example &amp; 42 ٣ !!! 🙂".split(),
    *"#Tag #tag #ΟΔΟΣ #İki #42 #".split(),
    *'well-known NICE İt \u212aiss "quoted" back\\slash \\N null'.split(),
    *[
        "",
        "\t",
        "\n",
        "\r\n",
        "\xa0",
        "\u2028",
        "\u200b",
        "\x1f",
        "\x85",
        ",",
        '""',
        "\\",
    ],
]

STOP_WORDS = [
    *[
        (word, "base")
        for word in ("the", "The", " a ", "of", "not", "wouldn't", "won't", "it's")
    ],
    *[
        ("'s", "base"),
        ("he'd've", "base"),
        ("", "base"),
        (None, "base"),
        ("needn't", "base"),
    ],
    *[("U", "extra"), ("cat", "extra"), ("news's", "extra"), ("very", "other")],
]
NOUNS = [
    *[
        (noun, None)
        for noun in "cat wolf box woman city ax axe glass glasses u need".split()
    ],
    *[
        ("mouse", ["mice", None]),
        ("axis", ["axes"]),
        ("ban", []),
        ("mic", ["mice", "mice"]),
    ],
]
VALENCE_LEXICON = [
    (n, word, valence)
    for n, (word, valence) in enumerate(
        [("nice", -3.0), (":)", 2.0), ("GREAT", 1.0), ("fairly", 0.4), ("yet", 0.0)]
        + [*POSITIVE_VALENCES.items(), *NEGATIVE_VALENCES.items()]
    )
]
IDIOMS = [
    "tidy wolves",
    "tidy wolves of",
    "ban awful",
    "the bomb",
    "Nice-Cat",
    "no a b c",
]
PHRASE_LEXICON = [
    *zip(IDIOMS, (-3.0, 0.5, 2.5, -1.0, 1.0, 1.0)),
    ("kind", -1.0),
    ("lot", 0.7),
]
WORD_MODIFIERS = [
    *[(word, "booster", 0.293) for word in ("very", "so", "fairly")],
    *[
        (word, "negator", -0.74)
        for word in ("not", "never", "isnt", "isn't", "slightly")
    ],
    *[
        ("slightly", "booster", -0.293),
        ("so", "emphasis", 1.25),
        ("this", "emphasis", 1.25),
    ],
    *[("but", "contrast", 1.5), ("yet", "contrast", 1.2)],
]
SAVED_MODELS = [
    (5_000_000_001, START + timedelta(hours=9), -0.5, 1.0, -0.5),
    (5_000_000_002, START + timedelta(hours=2), 0.2, 0.1, 0.2),
    (5_000_000_003, START + timedelta(hours=9), 0.3, 0.3, -0.6),
]
MODEL_TERMS = [
    (model[0], term, *[_random.uniform(low, 2) for low in (0.1, -2, -2, -2)])
    for model in SAVED_MODELS
    for term in _random.sample(
        [*NEUTRAL_WORDS, *POSITIVE_VALENCES, *NEGATIVE_VALENCES, "cat", "wolf", "mic"],
        25,
    )
]


def maybe_null(value, null_probability=0.05):
    return None if _random.random() < null_probability else value


def text():
    pools = (
        NEUTRAL_WORDS,
        NOUN_FORMS,
        list(POSITIVE_VALENCES),
        list(NEGATIVE_VALENCES),
        CONTEXT_WORDS,
        NOISE_TOKENS,
    )
    sampled_pools = _random.choices(pools, (5, 1, 1, 1, 5, 3), k=_random.randint(0, 14))
    return " ".join(_random.choice(pool) for pool in sampled_pools)


LONG_TEXT = " ".join(text() for _ in range(1500))
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "null",
    "\\N",
    "NaN",
    '"',
    " padded ",
    "ends in \\",
    LONG_TEXT,
]


def _generate_time_offset(max_minutes):
    return timedelta(
        minutes=_random.randint(0, max_minutes), microseconds=_random.choice((0, 0, 1))
    )


def _generate_raw_posts():
    rows = [
        (
            _random.choice((2**62, 2**40 + n, 2**40 + n // 2)),
            maybe_null(_random.choice((1, _random.randint(2, 40)))),
            maybe_null(START + _generate_time_offset(20_000)),
            maybe_null(START + _generate_time_offset(2), 0.2),
            maybe_null(_random.choice(("rain", "Rain", "trains", ""))),
            maybe_null(_random.choice(("en", "EN", "und"))),
            maybe_null(_random.randint(0, 2), 0.2),
            content,
        )
        for n, content in enumerate(
            [*[text() for _ in range(600)], *EDGE_CASE_TEXTS * 3]
        )
    ]
    near_duplicates = [
        (7, None, START + timedelta(microseconds=n), *[None] * 4, "nice")
        for n in (0, 1)
    ]
    return [
        *rows,
        *rows[:20],
        *near_duplicates,
        *[(8, *[None] * 6, content) for content in (None, "", None)],
    ]


def _generate_labelled_row(row_id):
    category = _random.choices(("Neutral", "Negative", "Positive"), (6, 3, 1))[0]
    category_words = {
        "Neutral": NEUTRAL_WORDS,
        "Negative": list(NEGATIVE_VALENCES),
        "Positive": list(POSITIVE_VALENCES),
    }[category]
    words = [
        *_random.choices([*NEUTRAL_WORDS, *POSITIVE_VALENCES, *NEGATIVE_VALENCES], k=1),
        *_random.choices(NEUTRAL_WORDS, k=4),
    ]
    words += [*_random.choices(category_words, k=2), f"rare{_random.randint(0, 400)}"]
    tokens = _random.choice((" ", " ", "  ", "\t")).join(words)
    score = {"Neutral": 0.0, "Negative": -0.5, "Positive": 0.5}[category]
    score = _random.choice(
        [score] * 30 + [-0.4999, 1.0, 63.69, float("nan"), float("-inf")]
    )
    tokens = _random.choice([tokens] * 30 + [tokens.upper(), "", " \t"])
    fields = f"{' '.join(words)} {text()}", tokens, score, category
    return (row_id, *[maybe_null(field, 0.01) for field in fields])


def _generate_labelled_posts():
    row_ids = [*range(-5, 1500), *range(2**62, 2**62 + 900)]
    rows = [
        _generate_labelled_row(row_id)
        for row_id in _random.sample(row_ids, len(row_ids))
    ]
    edge_case_rows = [
        (10**6 + n, content, content, 0.0, "Neutral")
        for n, content in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*rows, *edge_case_rows, (2 * 10**6, "ban", "ban", 0.0, "neutral ")]


def _generate_feed_posts():
    rows = []
    delays = [timedelta(hours=hours) for hours in (0, 1, 2, 5, 6, 6.0001, 30, -3, -400)]
    for n, row_count in enumerate((30, 1, 150, 40, 20, 60, 25)):
        arrived_at = START + timedelta(hours=3 * n)
        for _ in range(row_count):
            post = (
                maybe_null(len(rows) + 2**41),
                maybe_null(arrived_at - _random.choice(delays)),
                text(),
            )
            if rows and _random.random() < 0.4:
                post = _random.choice(rows)[3:6]
            if _random.random() < 0.1:
                post = *post[:2], _random.choice(EDGE_CASE_TEXTS)
            category = maybe_null(
                _random.choice(("Neutral", "Negative", "Positive", "Mixed"))
            )
            labels = (None, None, None) if n in (0, 4) else ("stale", 0.0, category)
            rows.append((2**35 - len(rows), 5000 * n, arrived_at, *post, *labels))
    return rows


def _generate_shard_line():
    texts = [
        "plain text",
        "",
        '""',
        '"a\ttab"',
        r'"say \"hi\" \\"',
        "bare\\",
        'a"b',
        '"open\\"',
    ]
    texts += ["line\u2028end\x85", '"x' + '\\"y' * 3000 + '"']
    scores = ["0.0", "-1", "1.0", "5e-1", "", "1.5", "NaN", "0,4", ".5", " 0.1"]
    scores += ['"0.25"', "0.1\x85"]
    categories = ["Neutral", "Negative", "Positive", "", "neutral", '"Positive"']
    fields = [
        _random.choice(pool[:2] * 5 + pool)
        for pool in (texts, texts, scores, categories)
    ]
    line = "\t".join([*fields, "more"][: _random.choice([4] * 12 + [1, 3, 5])])
    line = _random.choice(
        [line] * 20 + ["", '"', "rawData\ttokens\tsentiment\tCategory"]
    )
    for _ in range(_random.choice((0, 0, 0, 0, 1, 1, 2))):
        line = '"' + line.replace('"', '""') + '"'
    return line


def _generate_shard_lines():
    rows = [
        (file_id, 3 * n + 2, _generate_shard_line())
        for file_id in (1, 2, 2**40)
        for n in range(200)
    ]
    rows += [(1, 1, "rawData\ttokens\tsentiment\tCategory"), (4, 9, "")]
    return [*rows, (5, 1, f"12\t{'9' * 19}\t1\t"), (5, 2, "-7\t3\t0\t")]


def _generate_batch_timings():
    rows = []
    for run_id, batch_count in ((1, 900), (2, 20), (3, 1), (2**40, 300)):
        for batch_no in [*range(0, batch_count * 17, 17), 0, 17]:
            batch_size = _random.choice((1, 10, 40_000))
            started_at = START + timedelta(seconds=20 * len(rows))
            prepared_at = started_at + timedelta(
                microseconds=_random.randint(-(10**4), 10**6) + 9 * batch_size
            )
            predicted_at = prepared_at + timedelta(
                microseconds=_random.choice((0, 1, 123_456, 10**10))
            )
            rows.append(
                (
                    run_id,
                    batch_no,
                    maybe_null(batch_size),
                    started_at,
                    maybe_null(prepared_at),
                    maybe_null(predicted_at),
                )
            )
    return [*rows, *rows[:9], (9, 0, 7, START, START, START)]


TABLES = {
    "raw_posts": _generate_raw_posts(),
    "labelled_posts": _generate_labelled_posts(),
    "feed_posts": _generate_feed_posts(),
    "shard_lines": _generate_shard_lines(),
    "batch_timings": _generate_batch_timings(),
    "phrase_posts": [
        (n // 2, f"{text()} {_random.choice(IDIOMS)} {text()}") for n in range(300)
    ],
    "phrase_lexicon": PHRASE_LEXICON,
    "stop_words": STOP_WORDS,
    "nouns": NOUNS,
    "valence_lexicon": VALENCE_LEXICON,
    "word_modifiers": WORD_MODIFIERS,
    "saved_models": SAVED_MODELS,
    "model_terms": MODEL_TERMS,
}
WORD_LISTS_AND_MODELS = dict(list(TABLES.items())[6:])
