"""Spelling variants: words of a corpus that are one letter away from a far more frequent word.

Two words are near if inserting, deleting or replacing one letter turns one into the
other. The letters fall into ``GROUPS`` groups, and a word's counts of letters in each
group hardly change with one letter: one count may be one higher (the surplus) and one
may be one lower (the deficit). So the words are arranged in a trie by their counts,
group after group. Two tries are walked together, depth first, along branches whose counts
are equal or spend the surplus or deficit, and only words that meet in a leaf are compared.

The top of the trie is spread over the cluster: words of one length that agree in the
first ``TOP_GROUPS`` counts form a branch, and every word also asks in the branches
that one letter leads to. Large branches are split further, so that a task holds
at most ``BRANCH_WORDS`` words on either side.

A null or empty text has no words. Repeated rows count each time. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.runtime import checkpoint_root

#: Letters are grouped by their code points modulo this number, which spreads the frequent ones well.
GROUPS = 20
TOP_GROUPS = 3
BRANCH_WORDS = 50_000
#: Higher counts and lengths share the last branch, which bounds the number of branches.
TOP_COUNT, TOP_LENGTH = 7, 63
BRANCHES = (TOP_LENGTH + 1) * (TOP_COUNT + 1) ** TOP_GROUPS
#: A task sums the counts of so many words before it passes them on.
HELD_WORDS = 300_000

#: Latin-1 bytes: letters in lower case (outside A-Z as they are), all else a space.
_TO_RUNS = bytes(c if c >= 0xC0 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_TO_GROUPS = bytes(c % GROUPS for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of letters ``A-Z``, ``a-z`` and U+00C0 to U+00FF in Latin-1, with ``A-Z`` in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_TO_RUNS).split()


def word_counts(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of all words that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            words = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_length}
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group a word has."""
    groups = word.encode("latin-1").translate(_TO_GROUPS)
    return tuple(map(groups.count, range(GROUPS)))


def _branch(length: int, counts: Iterable[int]) -> int:
    branch = min(length, TOP_LENGTH)
    for n in counts:
        branch = branch * (TOP_COUNT + 1) + min(n, TOP_COUNT)
    return branch


def branches(word: str) -> tuple[int, set[int]]:
    """The branch that holds a word, and those in which it asks: all that one letter leads to and that don't come before.

    Of two near words in different branches, the one in the earlier branch asks.
    """
    length, top = len(word), letter_counts(word)[:TOP_GROUPS]
    own = _branch(length, top)
    one_more = [top, *([*top[:i], n + 1, *top[i + 1 :]] for i, n in enumerate(top))]
    reached = {_branch(length + 1, counts) for counts in one_more}
    for counts in one_more:
        reached.add(_branch(length, counts))
        reached.update(_branch(length, [*counts[:i], n - 1, *counts[i + 1 :]]) for i, n in enumerate(counts) if n)
    return own, {b for b in reached if b >= own}


def _trie(words: Iterable[tuple]) -> dict:
    """Nested dictionaries from one count to the next, with lists of the given tuples, which start with the word, as leaves."""
    root: dict = {}
    for entry in words:
        *path, last = letter_counts(entry[0])
        node = root
        for n in path:
            node = node.setdefault(n, {})
        node.setdefault(last, []).append(entry)
    return root


def _meeting(asking: dict | list, held: dict | list, surplus: int = 1, deficit: int = 1) -> Iterator[tuple[list, list]]:
    """Leaves of two tries whose counts differ by one surplus and one deficit at most."""
    if isinstance(asking, list):
        yield asking, held
        return
    for n, node in asking.items():
        if (same := held.get(n)) is not None:
            yield from _meeting(node, same, surplus, deficit)
        if surplus and (more := held.get(n + 1)) is not None:
            yield from _meeting(node, more, 0, deficit)
        if deficit and (less := held.get(n - 1)) is not None:
            yield from _meeting(node, less, surplus, 0)


def is_near(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing exactly one letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    more, half = len(b) - len(a), len(a) // 2
    # One letter leaves the first half or the rest as it is.
    if more > 1 or a[:half] != b[:half] and a[half:] != b[half + more :] or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 - more :] == b[i + 1 :]


def near_words(asking: Iterable[tuple[str, int, bool]], held: Iterable[tuple[str, int]]) -> dict[str, tuple[int, int, str]]:
    """For each word with near words on the other side: their number, and minus the count and the text of the best.

    ``asking`` tells of each word whether its own branch is the one asked. Both words
    of a pair ask there, and only the first in order counts.
    """
    found: dict[str, tuple[int, int, str]] = {}

    def add(word: str, near: str, n: int) -> None:
        known, *best = found.get(word, (0, 0, ""))
        found[word] = (known + 1, *min(best, [-n, near]))

    for left, right in _meeting(_trie(asking), _trie(held)):
        for a, n, at_home in left:
            for b, m in right:
                if (a < b or not at_home) and is_near(a, b):
                    add(a, b, m)
                    add(b, a, n)
    return found


def nearest_words(words: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """``(word, n_near, near, near_n)`` of words ``(word, n)`` that have near words: their number and the most frequent.

    Of equally frequent ones, the first in code-point order is taken.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                own, asked = branches(word)
                rows.append((own, True, True, word, n))
                rows += [(branch, False, branch == own, word, n) for branch in asked]
            if rows:
                names = ["branch", "held", "at_home", "word", "n"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    def search(key: tuple, table: pa.Table) -> pa.Table:
        held = table.filter(table["held"])
        asking = table.filter(pc.invert(table["held"]))
        sides = [zip(*(side[c].to_numpy().tolist() for c in names)) for side, names in ((asking, ["word", "n", "at_home"]), (held, ["word", "n"]))]
        found = near_words(*sides)
        n_near, near_n, near = zip(*found.values()) if found else ((), (), ())
        columns = {
            "word": pa.array(found, pa.string()),
            "n_near": pa.array(n_near, pa.int64()),
            "near_n": pa.array(near_n, pa.int64()),
            "near": pa.array(near, pa.string()),
        }
        return pa.Table.from_pydict(columns)

    rows = words.mapInArrow(deal, "branch long, held boolean, at_home boolean, word string, n long")
    # One row for each branch, of which there are BRANCHES at most.
    parts = lambda held: F.ceil(F.count_if(F.col("held") == held) / branch_words).cast("int")
    sizes = rows.groupBy("branch").agg(parts(True).alias("held_parts"), parts(False).alias("asking_parts"))
    sized = rows.join(F.broadcast(sizes.where("held_parts > 0")), "branch")
    # A word lies in one part of its side and meets every part of the other.
    part = lambda n: F.pmod(F.xxhash64("word"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = sized.withColumn("part", F.when(F.col("held"), part("held_parts")).otherwise(part("asking_parts")))
    dealt = dealt.withColumn("other", F.explode(F.when(F.col("held"), every("asking_parts")).otherwise(every("held_parts"))))
    side = lambda held: F.when(F.col("held") == held, F.col("part")).otherwise(F.col("other"))
    groups = dealt.select("branch", side(True).alias("held_part"), side(False).alias("asking_part"), "held", "at_home", "word", "n")
    found = groups.groupBy("branch", "held_part", "asking_part").applyInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct("near_n", "near"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.near_n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``(word, form)`` to the last form. Each round doubles the steps taken, and counts grow with each step, so there are few."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").checkpoint()
        moved = not roots.where("next IS NOT NULL").isEmpty()
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))
        if not moved:
            return roots


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every frequent word.

    ``form`` is the most frequent near word if it is at least ``factor`` times as
    frequent, and ``root`` is where following the forms ends.
    """
    checkpoint_root(documents.sparkSession)
    words = word_counts(documents, min_length, min_count).checkpoint()
    has_form = F.col("near_n") >= factor * F.col("n")
    found = words.join(nearest_words(words), "word", "left").select(
        "word",
        F.when(has_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n"),
    )
    found = found.checkpoint()
    found = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
