"""Look-up of many short strings in a word list, inside each row.

The list becomes one value: an array of buckets addressed by a word's hash.  An
array element is reached in one step however long the array is, so a look-up
costs about the same in a list of a hundred words and of fifty thousand, and
needs neither a join nor a shuffle.  The value goes to every task; it is meant
for lists that people keep, not for tables that grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, with all columns computed before the next step.

    Otherwise Spark adds the word list of the next look-up to the step that
    computes them, and every row carries a copy of the list.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


class WordList:
    """The distinct rows of ``words``, found by their string column ``key``; rows without a key are left out.

    Each method adds one column.  It names the list and the text once only, so that Spark
    merges the steps and no row carries the list.  A computed text that later steps
    read too must be ``settled`` first.
    """

    START = 2  # characters by which words are looked for within a text

    def __init__(self, words: DataFrame, key: str):
        self.key = key
        self._columns = words.columns
        self._listed = words.where(F.col(key).isNotNull()).distinct()

    def _with_list(self, df: DataFrame, address: Column) -> DataFrame:
        """Add the list, each row in the bucket of its ``address``, and the addresses' distinct lengths, longest first."""
        groups = self._listed.groupBy(_bucket(address).alias("at")) \
            .agg(F.collect_list(F.struct(*self._columns)).alias("rows")) \
            .agg(F.sort_array(F.collect_list(F.struct("at", "rows"))).alias("groups"))
        before = lambda i: F.when(i > 0, F.get("groups", i - 1)["at"]).otherwise(-1)
        empty = F.slice(F.get("groups", F.lit(0))["rows"], 1, 0)
        buckets = groups.select(F.flatten(F.transform("groups", lambda group, i: F.concat(
            F.array_repeat(empty, group["at"] - before(i) - 1), F.array(group["rows"]))))).scalar()
        lengths = self._listed.agg(F.sort_array(F.collect_set(F.length(address)), asc=False)).scalar()
        return df.withColumns({"_buckets": buckets, "_lengths": lengths})

    def with_contained(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add ``name``: the listed rows whose word stands anywhere in ``text``, each once.

        The text's distinct runs of two characters lead to the words that start with
        them, and only those are searched for in the text.
        """
        start = lambda word: F.left(word, F.lit(self.START))
        # Every run of n characters; none starts inside a surrogate pair.
        runs = lambda text: F.flatten(F.transform("_lengths", lambda n: F.array_distinct(F.regexp_extract_all(text, F.concat(
            F.lit(r"(?s)(?![\x{DC00}-\x{DFFF}])(?=(.{"), n.cast("string"), F.lit("}))")), F.lit(1)))))
        found = lambda text: F.transform(runs(text), lambda run: F.filter(F.get("_buckets", _bucket(run)), lambda row: (
            start(row[self.key]) == run) & F.contains(text, row[self.key])))
        held = F.transform(F.array(text), lambda text: F.flatten(F.filter(found(text), lambda rows: F.size(rows) > 0)))
        return self._with_list(df, start(F.col(self.key))).withColumn(name, F.get(held, F.lit(0))).drop("_buckets", "_lengths")

    def with_longest_prefixes(self, df: DataFrame, words: Column, name: str) -> DataFrame:
        """Add ``name``: for each string of the array ``words`` the longest listed word it starts with, or null."""
        listed = lambda part: F.exists(F.get("_buckets", _bucket(part)), lambda row: row[self.key] == part)
        starts = lambda word: F.array_distinct(F.transform("_lengths", lambda n: F.left(word, n)))  # a short word has few
        longest = lambda word: F.get(F.filter(starts(word), listed), F.lit(0))
        return self._with_list(df, F.col(self.key)).withColumn(name, F.transform(words, longest)).drop("_buckets", "_lengths")
