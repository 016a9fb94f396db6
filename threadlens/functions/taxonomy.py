"""Issue taxonomy: tagging texts with the categories whose keywords they contain.

The taxonomy is a small, fixed configuration table (categories, each with
keywords).  It is read once, with a size check, and travels with the tasks,
so tagging needs no join.  One automaton finds all keywords in a single pass
over a lower-cased text, so the time doesn't grow with their number.
Keywords match as plain substrings, and overlapping hits all count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .text import col

UNCATEGORIZED = "Uncategorized"

# More keywords than this are a configuration error rather than a workload:
# refuse instead of sending a huge table with every task.
MAX_KEYWORDS = 20_000

# What a search returns for each text.
_TEXT, _NAMES, _BOTH = "string", "array<string>", "categories string, words array<int>"
_ARROW_TYPES = {
    _TEXT: pa.string(),
    _NAMES: pa.list_(pa.string()),
    _BOTH: pa.struct([("categories", pa.string()), ("words", pa.list_(pa.int32()))]),
}


@dataclass(frozen=True)
class Taxonomy:
    """Categories in rank order, each with its distinct keywords."""

    categories: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.categories)

    def keyword_rows(self) -> list[tuple[str, str]]:
        return [(name, kw) for name, kws in self.categories for kw in kws]


def load_taxonomy(keywords: DataFrame, max_keywords: int = MAX_KEYWORDS) -> Taxonomy:
    """Read a (category, category_rank, keyword) table into a Taxonomy.

    The table is a bounded configuration input; its row count is checked
    before it is brought to the driver.
    """
    rows = (keywords.select("category", "category_rank", "keyword").distinct()
                    .limit(max_keywords + 1).collect())
    if len(rows) > max_keywords:
        raise ValueError(f"taxonomy has more than {max_keywords} keyword rows")
    by_cat: dict[str, tuple[int, set[str]]] = {}
    for r in rows:
        rank, kws = by_cat.get(r["category"], (r["category_rank"], set()))
        kws.add(r["keyword"])
        by_cat[r["category"]] = (min(rank, r["category_rank"]), kws)
    ordered = sorted(by_cat.items(), key=lambda kv: (kv[1][0], kv[0]))
    return Taxonomy(tuple((name, tuple(sorted(kws))) for name, (_, kws) in ordered))


def _found(lowered, groups: Sequence[tuple[str, Sequence[str]]], kind: str, value: Callable[[list[int]], object]) -> Column:
    """``value`` of the places of those groups of which each text contains a word; a missing text has none."""
    places: dict[str, int] = {}  # word -> its groups, one bit each
    for place, (_, words) in enumerate(groups):
        for word in words:
            places[word] = places.get(word, 0) | 1 << place
    everywhere = places.pop("", 0)  # each text contains the empty word

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for word, bits in places.items():
            automaton.add_word(word, bits)
        automaton.make_automaton()
        values: dict[int, object] = {}

        def tag(text: str | None) -> object:
            found = 0 if text is None else everywhere
            if text and places:
                for _, bits in automaton.iter(text):
                    found |= bits
            if found not in values:
                values[found] = value([place for place in range(len(groups)) if found >> place & 1])
            return values[found]

        for texts in batches:
            yield pa.array([tag(text) for text in texts.to_pylist()], arrow_type)

    arrow_type = _ARROW_TYPES[kind]
    # Filters on a deterministic column may be moved below it, with a second search of every text.
    return F.arrow_udf(run, kind).asNondeterministic()(col(lowered))


def category_hits(lowered, taxonomy: Taxonomy) -> Column:
    """Array of matching category names, in rank order, for lower-cased text."""
    names = taxonomy.names
    return _found(lowered, taxonomy.categories, _NAMES, lambda places: [names[place] for place in places])


def classify_keywords(text, taxonomy: Taxonomy, default: str = UNCATEGORIZED,
                      sep: str = ", ") -> Column:
    """Matching categories joined with ``sep``, or ``default`` when none.

    ``text`` should already be lower-cased (see ``with_categories``).
    """
    names = taxonomy.names
    return _found(text, taxonomy.categories, _TEXT, lambda places: sep.join(names[place] for place in places) or default)


def categories_and_words(lowered, taxonomy: Taxonomy, words: Sequence[str], default: str = UNCATEGORIZED,
                         sep: str = ", ") -> Column:
    """Categories as by ``classify_keywords``, and the places in ``words`` of those the text contains.

    Both come from one search of the lower-cased text, as a struct of
    ``categories`` and ``words``. Case counts in neither.
    """
    names = taxonomy.names

    def value(places: list[int]) -> dict[str, object]:
        return {"categories": sep.join(names[place] for place in places if place < len(names)) or default,
                "words": [place - len(names) for place in places if place >= len(names)]}

    return _found(lowered, [*taxonomy.categories, *((word, (word.lower(),)) for word in words)], _BOTH, value)


def with_categories(df: DataFrame, text_col: str, taxonomy: Taxonomy,
                    out: str = "categories") -> DataFrame:
    """Add ``out`` = tagged categories of ``text_col`` (any case)."""
    return df.withColumn(out, classify_keywords(F.lower(F.col(text_col)), taxonomy))


def join_labels(labels, sep: str = ", ") -> Column:
    """A label array as one text, labels separated by ``sep``."""
    return F.array_join(col(labels), sep)


def split_labels(categories, sep: str = ",") -> Column:
    """Joined categories to labels: split at every comma, trim spaces, drop empties.

    A category whose name holds commas therefore yields several labels.
    """
    pieces = F.transform(F.split(col(categories), sep), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))
