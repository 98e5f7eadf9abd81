"""Synthetic text and edge-case rows that every corpus operator must handle."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row document digest key node group rank place size count words unigrams bigrams
    trusted block bucket tile address token best first_id copies""".split()
)


class TextGenerator(random.Random):
    def words(self, count, vocab_size=5000):
        return [f"w{int(vocab_size ** self.random())}" for _ in range(count)]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, num_edits):
        """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
        words = list(words)
        for _ in range(num_edits):
            pos = self.randrange(len(words))
            num_deleted, num_inserted = self.choice([(1, 0), (0, 1), (1, 1)])
            words[pos : pos + num_deleted] = [f"x{self.getrandbits(30)}"] * num_inserted
        return words


def make_edge_case_documents(long_text_word_count=30_000):
    """Return rows with nulls, blanks, unusual characters, duplicate rows and IDs, and a very long text."""
    generator = TextGenerator(99)
    duplicate_text = generator.text(70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, " one\n"),
        (9006, "Ünï cödé ÉTÉ 日本語 🙂 \x00   \x1c x"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generator.text(70)),
        (None, duplicate_text),
        (None, generator.text(70)),
        (None, None),
        (-(2**63), generator.text(60)),
        (2**63 - 1, generator.text(long_text_word_count)),
    ]


def make_documents_df(spark, rows, clashing=True):
    """Build a DataFrame from (doc_id, text) rows, optionally adding columns to test name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    docs_df = spark.createDataFrame(table)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(rows):
    return rows.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def is_jvm_only(rows):
    """Return whether the physical plan runs without Python on the executors."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Arrow|Pandas|RDD", plan)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_LOWERCASE_TABLE)


def shingle_set(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def to_sorted_tuples(rows):
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
