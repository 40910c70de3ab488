"""Command-line interface with one subcommand per job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from postmood.jobs.chunking import BATCH_SIZES, rechunk_files, sample_files
from postmood.jobs.labelling import label_folder
from postmood.jobs.shards import repair_files
from postmood.jobs.training import train_from_files, train_from_lines, tune_from_files
from postmood.operators.sampling import CHUNKS, FOLDS, SAMPLE_SEED
from postmood.operators.training import DEFAULT_REGULARIZATION, Penalty
from postmood.operators.tuning import ELASTIC_NET_PARAMS, REG_PARAMS, build_param_grid
from postmood.plans import all_queries
from postmood.session import build_session
from postmood.sources import word_files
from postmood.sources.delimited import CSV, SINGLE_LINE, TSV, Dialect
from postmood.sources.mllib import export_current_model, load_mllib_model
from postmood.sources.models import ModelFolder
from postmood.streaming.arrivals import (
    SECONDS_BETWEEN_FILES,
    measure_file_arrival_latency,
)
from postmood.streaming.benchmark import benchmark_files, compute_mean_latencies
from postmood.streaming.ingest import ingest_folder
from postmood.streaming.runner import UNTIL_DRAINED, Limits
from postmood.streaming.scoring import DEFAULT_LIMITS, score_folder

_OPTIONS = {
    "--input": {"required": True, "help": "folder of input files"},
    "--corpus": {"required": True, "nargs": "+", "help": "corpus files or folders"},
    "--output": {"required": True, "help": "folder to write to"},
    "--word-lists": {"required": True, "help": "folder of the four word tables"},
    "--models": {"required": True, "help": "folder of saved models"},
    "--test-rows": {
        "required": True,
        "help": "folder to overwrite with the held-out rows",
    },
    "--publish-to": {"help": "model folder for the winner"},
    "--full-rules": {
        "action": "store_true",
        "help": "also apply idioms and special cases",
    },
    "--comma": {"action": "store_true", "help": "the files are comma-separated"},
    "--single-line": {
        "action": "store_true",
        "help": "no text has a line break, so large files can be split among tasks",
    },
    "--quarantine": {
        "help": "folder for malformed records, which otherwise end the job"
    },
    "--columns": {
        "nargs": "+",
        "help": "columns of the files; by default those of the first",
    },
    "--pace": {
        "type": float,
        "default": SECONDS_BETWEEN_FILES,
        "help": "seconds between files",
    },
    "--reg-param": {"type": float, "default": DEFAULT_REGULARIZATION.reg_param},
    "--elastic-net": {"type": float, "default": DEFAULT_REGULARIZATION.elastic_net},
    "--reg-params": {"type": float, "nargs": "+", "default": REG_PARAMS},
    "--elastic-nets": {"type": float, "nargs": "+", "default": ELASTIC_NET_PARAMS},
    "--folds": {"type": int, "default": FOLDS},
    "--chunks": {"type": int, "default": CHUNKS, "help": "number of files"},
    "--batch-sizes": {"type": int, "nargs": "+", "default": BATCH_SIZES},
    "--seed": {"type": int, "default": SAMPLE_SEED},
    "--files-per-batch": {"type": int, "default": 1},
    "--time-limit": {
        "type": float,
        "help": "seconds after which the stream stops; 0 for none. Only score has a default: 600",
    },
    "--follow": {
        "action": "store_true",
        "help": "wait for new files until the time limit",
    },
    "--untimed": {
        "action": "store_true",
        "help": "skip timing and console output, for speed",
    },
    "--damaged": {
        "action": "store_true",
        "help": "read line by line and tolerate bad lines",
    },
    "--mllib-model": {"required": True, "help": "folder of a saved MLlib model"},
    "--stop-list": {
        "help": "file with one stop word per line; by default an English list"
    },
    "--extra-stop-words": {"nargs": "+", "default": ()},
    "--lexicon": {"required": True, "help": "file of tab-separated words and valences"},
    "--noun-index": {"required": True, "help": "file whose lines start with a noun"},
    "--noun-exceptions": {
        "required": True,
        "help": "file of irregular forms and their nouns",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--save-to": {"help": "new Parquet folder for the full result"},
}


def label(spark: SparkSession, args: Namespace) -> None:
    """Label raw CSV exports using the lexicon and write the corpus."""
    paths = args.input, args.word_lists, args.output
    label_folder(
        spark, *paths, args.full_rules, args.quarantine, _get_dialect(args, CSV)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and publish a classifier."""
    penalty = Penalty(args.reg_param, args.elastic_net)
    outputs = args.test_rows, args.models
    if not args.damaged:
        train_from_files(
            spark, args.corpus, *outputs, penalty, _get_dialect(args), args.quarantine
        )
    elif args.quarantine:
        train_from_lines(spark, args.corpus, args.quarantine, *outputs, penalty)
    else:
        raise SystemExit(
            "--damaged needs a --quarantine folder for the lines beyond repair."
        )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the classifier's regularization parameters with cross-validation."""
    grid = build_param_grid(args.reg_params, args.elastic_nets)
    read_args = _get_dialect(args), args.quarantine
    tune_from_files(
        spark, args.corpus, grid, args.folds, args.publish_to, *read_args
    ).show(len(grid))


def score(spark: SparkSession, args: Namespace) -> None:
    """Classify incoming corpus files with the current model."""
    paths = args.models, args.word_lists, args.input, args.output
    options = {
        "timed": not args.untimed,
        "damaged": args.damaged,
        "columns": args.columns,
    }
    limits = _get_limits(args, DEFAULT_LIMITS)
    score_folder(
        spark,
        *paths,
        args.files_per_batch,
        limits,
        dialect=_get_dialect(args),
        **options,
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Repair malformed corpus files and quarantine unrecoverable lines."""
    repair_files(spark, args.corpus, args.output)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming corpus files into a typed table, quarantining invalid records."""
    ingest_folder(
        spark, args.input, args.output, args.files_per_batch, _get_limits(args)
    )


def rechunk(spark: SparkSession, args: Namespace) -> None:
    """Split a corpus into files of contiguous rows."""
    rechunk_files(
        spark,
        args.corpus,
        args.output,
        args.chunks,
        _get_dialect(args),
        args.quarantine,
    )


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write files of sampled rows, one folder per batch size."""
    sample_files(
        spark, args.corpus, args.output, args.batch_sizes, args.chunks, args.seed
    )


def benchmark(spark: SparkSession, args: Namespace) -> None:
    """Measure the scoring stream's latency for several batch sizes."""
    paths = args.models, args.word_lists, args.corpus
    batches_df = benchmark_files(spark, *paths, args.batch_sizes, args.chunks)
    if args.save_to:
        batches_df.write.parquet(args.save_to)
    compute_mean_latencies(batches_df).orderBy("batch_size").show(len(args.batch_sizes))


def arrivals(spark: SparkSession, args: Namespace) -> None:
    """Measure arrival-to-prediction latency while files arrive continuously."""
    paths = args.models, args.word_lists, args.corpus, args.output
    measure_file_arrival_latency(spark, *paths, args.pace).write.parquet(
        f"{args.output}/files"
    )
    spark.read.parquet(f"{args.output}/files").orderBy("file_id").show()


def export_model(spark: SparkSession, args: Namespace) -> None:
    """Export the current model as an MLlib pipeline that can be loaded without this library."""
    export_current_model(spark, args.models, args.mllib_model)


def import_model(spark: SparkSession, args: Namespace) -> None:
    """Publish a TF-IDF logistic regression model saved by MLlib."""
    ModelFolder(spark, args.models).save(load_mllib_model(spark, args.mllib_model))


def import_words(spark: SparkSession, args: Namespace) -> None:
    """Build the word tables from published text files."""
    word_files.write_word_lists(
        args.word_lists,
        stop_words=word_files.read_stop_list(
            spark, args.stop_list, args.extra_stop_words
        ),
        nouns=word_files.read_nouns(spark, args.noun_index, args.noun_exceptions),
        valence_lexicon=word_files.read_valences(spark, args.lexicon),
        word_modifiers=word_files.build_english_modifiers(spark),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show()


_CORPUS_OPTIONS = "--corpus --comma --single-line --quarantine"
_STREAM_OPTIONS = "--input --output --files-per-batch --time-limit --follow"
_WORD_FILE_OPTIONS = (
    "--stop-list --extra-stop-words --lexicon --noun-index --noun-exceptions"
)
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    label: "--input --word-lists --output --full-rules --quarantine --single-line",
    train: f"{_CORPUS_OPTIONS} --damaged --test-rows --models --reg-param --elastic-net",
    tune: f"{_CORPUS_OPTIONS} --reg-params --elastic-nets --folds --publish-to",
    score: f"--models --word-lists {_STREAM_OPTIONS} --untimed --damaged --columns --single-line",
    repair: "--corpus --output",
    ingest: _STREAM_OPTIONS,
    rechunk: f"{_CORPUS_OPTIONS} --output --chunks",
    sample: "--corpus --output --batch-sizes --chunks --seed",
    benchmark: "--models --word-lists --corpus --batch-sizes --chunks --save-to",
    arrivals: "--models --word-lists --corpus --output --pace",
    export_model: "--models --mllib-model",
    import_model: "--mllib-model --models",
    import_words: f"{_WORD_FILE_OPTIONS} --word-lists",
    query: "name --data --save-to",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="postmood", description="Sentiment of short posts, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _get_limits(args: Namespace, default: Limits = UNTIL_DRAINED) -> Limits:
    seconds = default.seconds if args.time_limit is None else args.time_limit
    return Limits(seconds=seconds or None, follow=args.follow)


def _get_dialect(args: Namespace, default: Dialect = TSV) -> Dialect:
    dialect = CSV if getattr(args, "comma", False) else default
    return dialect | SINGLE_LINE if args.single_line else dialect
