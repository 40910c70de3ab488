"""Build the four word tables from the text formats in which word lists are usually published."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.session import create_small_df
from postmood.sources.folders import materialize
from postmood.sources.positions import numbered_file_rows, with_file_split
from postmood.sources.tables import SCHEMAS, table_path

# English words that modify the valence of nearby words, in cleaned form and keyed by kind and
# weight. Lexicon files do not include them.
ENGLISH_MODIFIERS = {
    (
        "booster",
        0.293,
    ): """absolutely amazingly awfully completely considerably decidedly deeply
        effing enormously entirely especially exceptionally extremely fabulously flippin flipping
        frickin fricking friggin frigging fucking fully greatly hella highly hugely incredibly
        intensely majorly more most particularly purely quite really remarkably so substantially
        thoroughly totally tremendously uber unbelievably unusually utterly very""",
    (
        "booster",
        -0.293,
    ): """almost barely hardly kinda kindof less little marginally occasionally
        partly scarcely slightly somewhat sorta sortof""",
    (
        "negator",
        -0.74,
    ): """aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt
        hasnt havent isnt mightnt mustnt neednt neither never none nope nor not nothing nowhere
        oughtnt rarely seldom shant shouldnt uhuh wasnt werent without wont wouldnt""",
    ("emphasis", 1.25): "so this",
    ("contrast", 1.5): "but",
}

# The default stop list is Spark's English list without the words containing apostrophes. It also
# excludes these two words and adds modal verbs and contraction fragments.
EXCLUDED_STOP_WORDS = ("cannot", "ought")
ADDITIONAL_STOP_WORDS = (
    """might must need ma o ve y d ll m re ain aren couldn didn doesn hadn hasn haven
    isn mightn mustn needn shan shouldn wasn weren won wouldn wo sha""".split()
)


def build_english_stop_list(spark: SparkSession) -> DataFrame:
    """Build the default ``stop_words`` table, used when no base list is provided."""
    defaults = StopWordsRemover.loadDefaultStopWords("english")
    base_words = [
        word for word in defaults if "'" not in word and word not in EXCLUDED_STOP_WORDS
    ]
    rows = [(word, "base") for word in (*base_words, *ADDITIONAL_STOP_WORDS)]
    return create_small_df(spark, rows, SCHEMAS["stop_words"])


def read_stop_list(
    spark: SparkSession, path: str | None = None, extra_words: Sequence[str] = ()
) -> DataFrame:
    """Build ``stop_words`` from a one-word-per-line file or the English list, plus domain words."""
    if path is None:
        base_df = build_english_stop_list(spark)
    else:
        base_df = spark.read.text(path).selectExpr("value as word", "'base' as origin")
    extra_rows = [(word, "extra") for word in extra_words]
    return base_df.union(create_small_df(spark, extra_rows, SCHEMAS["stop_words"]))


def read_valences(spark: SparkSession, path: str) -> DataFrame:
    """Read ``valence_lexicon`` from tab-separated words and valences, ignoring extra fields."""
    fields = F.split("value", "\t")
    with numbered_file_rows(
        with_file_split(spark.read.text(path)), "entry_id"
    ) as lines:
        entries = lines.filter(F.trim("value") != "").select(
            "entry_id",
            fields[0].alias("word"),
            fields[1].cast("double").alias("valence"),
        )
        return materialize(entries, "lexicon")


def read_nouns(spark: SparkSession, index_path: str, exceptions_path: str) -> DataFrame:
    """Read ``nouns`` from a noun index and a list of irregular forms, both in WordNet format.

    Each index line starts with its noun; lines that start with a space belong to the file header.
    Each exception line contains an irregular form followed by its base nouns.
    """
    fields = F.split("value", " ")
    nouns = (
        spark.read.text(index_path).select(fields[0].alias("noun")).filter("noun != ''")
    )
    irregular_forms = (
        spark.read.text(exceptions_path)
        .select(fields[0].alias("form"), F.posexplode(fields).alias("position", "noun"))
        .filter("position > 0")
        .groupBy("noun")
        .agg(F.sort_array(F.collect_set("form")).alias("irregular_forms"))
    )
    return nouns.distinct().join(irregular_forms, "noun", "left")


def build_english_modifiers(spark: SparkSession) -> DataFrame:
    """Build the English ``word_modifiers`` table."""
    rows = [
        (word, *attrs)
        for attrs, words in ENGLISH_MODIFIERS.items()
        for word in words.split()
    ]
    return create_small_df(spark, rows, SCHEMAS["word_modifiers"])


def write_word_lists(output_dir: str, **tables: DataFrame) -> None:
    """Write each word table under its keyword name, failing if the table already exists."""
    for name, df in tables.items():
        df.write.parquet(table_path(output_dir, name))
