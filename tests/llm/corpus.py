"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

from postmood.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ru ten sha po vi".split(),
    "bb": "ét oin eau çu ré lle ai mon".split(),
    "cc": "да но ми ск ов ра ель ту".split(),
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "two words",
        "two\nWORDS ",
        "12 34 !?",
    ),
    *(
        "É é İ ı K",
        "no\xa0break\u2028here \x85 \x1f \0",
        "🙂 𝒳 漢字 ▁ <s> </s> <0x41> \ufffd",
    ),
    "loop " * 300,
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key words word line line_no line_nos leaf position size count root node vector group "
    "hit_words kept label rank ids paths digest row payload date host path tokens key.doc_id"
).split()


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=word_count)
    return "".join(
        word + separator
        for word, separator in zip(words(rng, word_count, lang), separators)
    )


def make_near_duplicate(rng: random.Random, text: str, edit_count: int) -> str:
    """Return a near-duplicate of ``text`` with random words replaced, inserted or deleted."""
    tokens = text.split()
    for _ in range(edit_count):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def split(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into byte tokens on ASCII whitespace. Lowercasing affects A-Z only."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def assign_shuffled_ids(rng: random.Random, texts: list) -> list[tuple]:
    """Pair texts with unordered, non-contiguous ids, including negative and extreme values."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts))]
    return list(zip(ids, texts))


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, plus conflicting columns."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_conflicting_columns(
        create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])
