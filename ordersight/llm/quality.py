"""Quality rules: per-document repetition measures and lines shared across a host.

Two judgements are made on every document, both with built-in functions only:

* Base rules look at the document alone: too few words, or too many words inside passages
  that the same document repeats.
* The line rule looks across documents. Lines are normalised and hashed, and the distinct
  texts that carry each line are counted per host. A line on a large share of its host's
  texts is a template, not content: it is taken out. A document that consists mostly of
  such lines is depleted and rejected.

Exact copies of a text count once, and a line that only near copies of one text share is no
template, so a page that was crawled a thousand times, altered or not, keeps its content.
Pages that add lines of their own to the same long notice are no copies, however few these are.
Short lines may recur by chance, so their limit is a share of the host's texts. A long line
on many different documents is a template however large the host is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.words import strip, words
from ordersight.sources.outputs import materialize

NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
MARKS = 8
LONG_LINE = 5
LONG_CHARS = 40


def _line_key(line: Column) -> Column:
    """A hash of the line; it is odd if the line is long. That is ``LONG_LINE`` words or, for
    scripts without spaces, ``LONG_CHARS`` characters."""
    is_long = (F.length(strip(line)) >= LONG_CHARS) | (F.size(words(line)) >= LONG_LINE)
    return F.xxhash64(F.lower(strip(line))).bitwiseAND(F.lit(-2)).bitwiseOR(is_long.cast("long"))


def _is_long(line_key: str) -> Column:
    return F.col(line_key).bitwiseAND(F.lit(1)) == 1


def _lines(text: Column) -> Column:
    """Lines that hold at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: strip(x) != "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined_runs(runs: Column, step: int) -> Column:
    """Hashes of runs twice as long at most: each with the one that starts ``step`` later."""
    before = F.slice(runs, F.lit(1), F.greatest(F.size(runs) - step, F.lit(0)))
    return F.zip_with(before, F.slice(runs, F.lit(step + 1), F.size(runs)), lambda a, b: F.xxhash64(a, b))


def _marks(text: Column) -> Column:
    """``MARKS`` numbers that a text has in common with its near copies, mostly.

    They are its smallest hashes of three words. An altered word changes them only if it takes
    one away or brings in a smaller one. A text with too few words has some of its own.
    """
    runs = _let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda r: _joined_runs(r, 1))
    smallest = F.slice(F.sort_array(F.array_distinct(_let(runs, lambda r: _joined_runs(r, 1)))), 1, MARKS)
    own = _let(F.xxhash64(text), lambda h: F.array(*[h.bitwiseXOR(F.lit(i)) for i in range(MARKS)]))
    marks = F.slice(F.concat(smallest, own), 1, MARKS)
    return F.transform(marks, lambda h: h.bitwiseAND(F.lit(2**31 - 1)).cast("int"))


def _texts_with_own_lines(placed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per frequent line, how many of its texts have lines beyond those that such texts share.

    An altered copy has its altered lines in place of shared ones, so it has no more lines than
    the copies share among them. A page that adds its own lines to a template has more. Texts
    are grouped by the first and the last of their frequent lines, in the order of their keys:
    seldom are both altered.
    """
    of_text = placed.groupBy("host", "text_key").agg(F.collect_list("line_key").alias("lines"))
    ends = F.array_distinct(F.array(F.array_min("lines"), F.array_max("lines")))
    grouped = of_text.select("host", "text_key", "lines", F.explode(ends).alias("end"))
    shared = grouped.select("host", "end", F.explode("lines").alias("line_key")).distinct()
    shared = shared.groupBy("host", "end").agg(F.count(F.lit(1)).alias("shared"))
    most = grouped.select("host", "text_key", "end").join(shared, ["host", "end"]).groupBy("host", "text_key").agg(F.max("shared").alias("shared"))
    has_own = most.join(sizes, "text_key").where("n_lines > shared").select("host", "text_key")
    return placed.join(has_own, ["host", "text_key"]).groupBy("host", "line_key").agg(F.count(F.lit(1)).alias("with_own"))


def template_lines(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_documents: int = 10,
    min_share: float = 0.05,
    max_documents: int = 50,
) -> DataFrame:
    """Per distinct text, the keys of its lines that are templates of its host.

    These are on at least ``min_documents`` distinct texts and on at least ``min_share`` of
    the host's distinct texts, and those texts are not just near copies of each other. A long
    line is also a template if it is on more than ``max_documents`` different documents,
    however many the host has.

    One row per text that has any: ``host``, ``text_key``, ``line_keys``. A null host counts
    as the empty one. An empty table gives no rows.
    """
    texts = docs.where(F.col(text).isNotNull())
    own = F.coalesce(F.col(host), F.lit("")).alias("host"), F.xxhash64(text).alias("text_key")
    keys = F.array_distinct(F.transform(_lines(F.col(text)), _line_key))
    one_text = F.lit(None).cast("long")  # stands for the text itself, to count a host's texts
    carried = texts.select(*own, F.explode(F.concat(keys, F.array(one_text))).alias("line_key")).distinct()
    counts = materialize(
        carried.groupBy("host", "line_key").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= min_documents),
        "line-counts",
    )
    hosts = counts.where(F.col("line_key").isNull()).select("host", F.col("texts").alias("host_texts"))
    frequent = counts.where(F.col("line_key").isNotNull()).join(hosts, "host")
    frequent = frequent.withColumn("in_share", F.col("texts") >= min_share * F.col("host_texts"))
    is_many = _is_long("line_key") & (F.col("texts") > max_documents)
    frequent = frequent.where(F.col("in_share") | is_many).drop("host_texts")
    placed = texts.select(*own, F.explode(keys).alias("line_key")).join(frequent, ["host", "line_key"]).distinct()
    placed = materialize(placed, "frequent-lines")

    n_lines = F.size(F.array_distinct(F.transform(_lines(F.col(text)), lambda x: F.lower(strip(x))))).alias("n_lines")
    marks = texts.select(F.xxhash64(text).alias("text_key"), _marks(F.col(text)).alias("marks"), n_lines).distinct()
    marks = materialize(marks.join(placed, "text_key", "left_semi"), "marks")
    marked = placed.join(marks, "text_key").select("host", "line_key", "texts", "in_share", F.explode_outer("marks").alias("mark"))
    # (A plain explode would have Spark work out the marks twice, to leave out empty ones.)
    # Near copies bring few marks of their own, a fifteenth of their number at the most where
    # four fifths of their runs of five words are equal. Different documents bring one each.
    documents = marked.distinct().groupBy("host", "line_key", "texts", "in_share").agg((F.count(F.lit(1)) / MARKS).alias("documents"))
    # Pages with little but a template look like near copies by their marks, not by their lines.
    with_own = _texts_with_own_lines(placed, marks.select("text_key", "n_lines"))
    documents = documents.join(with_own, ["host", "line_key"], "left")
    own = F.when(2 * F.col("with_own") >= F.col("texts"), F.col("with_own"))
    documents = documents.withColumn("documents", F.greatest("documents", own))
    different = F.col("documents") >= 3 + F.col("texts") / 8
    # Up to half of a document's marks may lie in the templates themselves, which all share.
    many = (F.col("texts") > max_documents) & (2 * F.col("documents") > max_documents)
    templates = documents.where(different & (F.col("in_share") | many))
    templates = templates.select("host", "line_key")
    return placed.join(templates, ["host", "line_key"]).groupBy("host", "text_key").agg(F.collect_list("line_key").alias("line_keys"))


def _repeat_words(words: Column) -> Column:
    """Number of words inside windows that occur twice or more."""
    windows = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(windows, lambda runs: _joined_runs(runs, 1))  # hashes of two words
    windows = _let(windows, lambda runs: _joined_runs(runs, 2))  # of four
    windows = _let(windows, lambda runs: _joined_runs(runs, 4))  # of eight

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(F.sort_array(repeated(s)), lengths))

    def repeated(s: Column) -> Column:
        equal = lambda x, i: F.coalesce(x.h == F.get(s, i).h, F.lit(False))
        return F.transform(F.filter(s, lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x.i)

    def lengths(starts: Column) -> Column:
        new = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    # Only a document with two equal windows needs their positions.
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def _measures(text: Column) -> Column:
    """The measures of a document on its own, as a struct."""
    of_words = _let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    symbols = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_SYMBOLS, "")).cast("long")
    repeated_lines = _let(_lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    return F.struct(of_words.alias("words"), symbols.alias("n_symbols"), repeated_lines.alias("n_dup_lines"))


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_documents: int = 10,
    min_share: float = 0.05,
    min_left_percent: int = 30,
    max_documents: int = 50,
) -> DataFrame:
    """Judge every document by the base rules and by the lines it shares with its host.

    Returns one row per input row: ``document`` (a struct of all input columns, whatever
    their names), the measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``, ``n_shared_words`` (words on lines that were removed),
    ``clean_text`` (the text without those lines; unchanged if there are none),
    ``base_failed`` and ``kept``.

    A null or blank text has no words, fails the base rules and keeps its text as it is.
    Repeated rows are judged alike. An empty table gives no rows.
    """
    shared = template_lines(docs, text, host, min_documents, min_share, max_documents)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    rows = rows.withColumn("host", F.coalesce(F.col("document")[host], F.lit("")))
    body = F.col("document")[text]
    rows = rows.withColumn("text_key", F.xxhash64(body))
    judged = rows.join(shared, ["host", "text_key"], "left").withColumn("measures", _measures(body))
    own = {name: F.col(f"measures.{name}") for name in ("n_symbols", "n_dup_lines")}
    own |= {name: F.col(f"measures.words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}
    judged = judged.withColumns(own)
    is_shared = lambda x: F.array_contains("line_keys", _line_key(x))
    removed = F.filter(_lines(body), is_shared)
    judged = judged.withColumn(
        "n_shared_words",
        F.when(F.col("line_keys").isNull(), F.lit(0)).otherwise(F.size(words(F.array_join(removed, "\n")))).cast("long"),
    )
    left = F.array_join(F.filter(F.split(body, "\n"), lambda x: (strip(x) == "") | ~is_shared(x)), "\n")
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    depleted = 100 * (F.col("n_words") - F.col("n_shared_words")) < min_left_percent * F.col("n_words")
    return judged.select(
        "document",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_shared_words",
        F.when(F.col("n_shared_words") > 0, left).otherwise(body).alias("clean_text"),
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
    )
