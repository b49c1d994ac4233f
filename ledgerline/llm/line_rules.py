"""Cleans texts line by line, then rejects documents that lose too much.

A line fails if

* it is navigation: menu entries between separators such as ``|``,
* it is boilerplate: a licence, copyright, cookie or subscription notice,
* its punctuation is not that of prose: it does not end a sentence, or stray marks stand all over it, or
* it repeats an earlier line of the text.

Failing lines are removed, and lines without a word with them. A document is rejected if it loses more than
``MOST_LOST`` of its characters, and also by its whole text: if it has fewer than ``LEAST_WORDS`` words, or if more
than ``MOST_REPEATED`` of them stand in a run of ``RUN`` words that the text has twice or more.

All work is Spark SQL on one row at a time, without a shuffle. A null or empty text has no lines and is rejected.
Rows are judged by their text alone, so repeated rows and ids get equal verdicts. Long texts are judged whole; the
work grows with their length, and for texts that repeat runs with its logarithm too.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents

LEAST_WORDS = 10
RUN = 5
MOST_REPEATED = 0.2
MOST_LOST = 0.3

WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
A_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: What ends a line of prose: a sentence mark, then closing quotes and brackets.
SENTENCE_END = r"[.!?:;…。！？؟।][\"'\p{Pe}\p{Pf}\p{Pi}]*\z"
#: Marks that prose seldom has. A line may have one in so many characters.
STRAY_MARK = r"[#*$%&<>=~^{}\\]++|[!?]{2,}+"
STRAY_EVERY = 50
#: What every line has that breaks the rules of separators or stray marks; most lines of prose have none of it.
ODD_MARK = r"[#*$%&<>=~^{}\\|/›»•·]|[!?]{2}"
SEPARATOR = r"[\x20\x09][|/›»•·>](?=[\x20\x09])"
LEAST_SEPARATORS = 2
#: Notices that stand on lines of their own. A longer line is prose that may mention them.
NOTICE_LENGTH = 200
NOTICE = (
    r"all rights reserved|copyright (?:\(c\)|©|[0-9]{4})|licen[sc]ed under|released under the|"
    r"(?:uses?|accept) cookies|privacy policy|terms (?:of (?:use|service)|and conditions)|enable javascript|"
    r"subscribe to our|click here|lorem ipsum"
)
RULES = ["navigation", "boilerplate", "punctuation"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of ``RUN`` words that occurs twice or more; a 64-bit hash tells runs apart."""

    def again(placed: Column) -> Column:
        same = lambda i, run: F.coalesce(F.get(placed, i)["run"] == run, F.lit(False))
        return F.filter(placed, lambda x, i: same(i - 1, x["run"]) | same(i + 1, x["run"]))

    def covered(starts: Column) -> Column:
        until_next = lambda start, i: F.least(F.lit(RUN), F.coalesce(F.get(starts, i + 1) - start, F.lit(RUN)))
        return F.aggregate(F.transform(starts, until_next), F.lit(0), lambda total, n: total + n)

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("start"))))
        starts = F.sort_array(F.transform(let(placed, again), lambda x: x["start"]))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(starts, covered))

    shifted = [F.slice(words, i + 1, F.size(words) - RUN + 1).alias(f"word_{i}") for i in range(RUN)]
    runs = F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))
    return F.when(F.size(words) > RUN, let(runs, count)).otherwise(0)


def line_fault(line: Column) -> Column:
    """The first of ``RULES`` that a line breaks, or null."""
    odd = line.rlike(ODD_MARK)
    return (
        F.when(odd & (F.regexp_count(line, F.lit(SEPARATOR)) >= LEAST_SEPARATORS), "navigation")
        .when((F.length(line) <= NOTICE_LENGTH) & F.lower(line).rlike(NOTICE), "boilerplate")
        .when(~F.right(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(8)).rlike(SENTENCE_END), "punctuation")
        .when(odd & (F.regexp_count(line, F.lit(STRAY_MARK)) * STRAY_EVERY > F.length(line)), "punctuation")
    )


def judged_words(words: Column) -> Column:
    characters = F.length(F.array_join(words, ""))
    return F.struct(F.size(words).alias("n_words"), characters.alias("word_chars"), repeated_words(words).alias("n_repeat_words"))


def judged_lines(lines: Column) -> Column:
    """Judge the lines that have a word: counts of repeats and of each fault, the share lost and the clean text."""

    def of_faults(first: Column, faults: Column) -> Column:
        kept = F.filter(first, lambda line, i: F.get(faults, i).isNull())
        broken = lambda rule: F.size(F.filter(faults, lambda fault: fault == rule)).alias(f"n_{rule}")
        characters = lambda some: F.length(F.array_join(some, ""))
        lost = lambda left: 1 - characters(left) / F.greatest(characters(lines), F.lit(1))
        return let(kept, lambda left: F.struct(
            (F.size(lines) - F.size(first)).alias("n_dup_lines"), *map(broken, RULES), lost(left).alias("lost"),
            F.array_join(left, "\n").alias("clean_text"),
        ))

    return let(F.array_distinct(lines), lambda first: let(F.transform(first, line_fault), lambda faults: of_faults(first, faults)))


def judge(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and a struct ``judged`` with counts, verdicts and the clean text.

    ``n_navigation``, ``n_boilerplate`` and ``n_punctuation`` count different lines that break a rule, ``lost`` is the
    share of characters in removed lines, ``base_failed`` is the verdict by the whole text and ``kept`` the one by all rules.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))
    failed = lambda w: (w["n_words"] < LEAST_WORDS) | (w["n_repeat_words"] > MOST_REPEATED * w["n_words"])
    by_words, by_lines = ["n_words", "word_chars", "n_repeat_words"], ["n_dup_lines", *(f"n_{rule}" for rule in RULES), "lost", "clean_text"]
    judged = let(let(words, judged_words), lambda w: let(let(lines, judged_lines), lambda x: F.struct(
        *(w[name].alias(name) for name in by_words), *(x[name].alias(name) for name in by_lines),
        failed(w).alias("base_failed"), (~failed(w) & (x["lost"] <= MOST_LOST)).alias("kept"),
    )))
    return docs.withColumn("judged", judged)


def clean(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns and without the lines that fail."""
    good = judge(docs).where("judged.kept")
    return good.withColumn("text", F.col("judged.clean_text")).select(docs.columns)


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for every document."""
    long = lambda name: F.col(f"judged.{name}").cast("long").alias(name)
    symbols = F.regexp_count("text", F.lit(SYMBOLS))
    return judge(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", long("n_words"), long("word_chars"), F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        long("n_dup_lines"), long("n_repeat_words"), "judged.base_failed", "judged.kept", "judged.lost",
        *(long(f"n_{rule}") for rule in RULES),
    )
