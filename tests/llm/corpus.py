"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
import re
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from adtally.llm.encoding import tokenizer_path
from adtally.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_no key rank digest size count weight copies kept node group length ids offset verdict "
    "target label score matches sequence_id col a.b `"
).split()

SYLLABLES = {
    "aa": "ta ka lo mi su ne".split(),
    "bb": "sch ung ber keit ü ach".split(),
    "cc": "eau ç ille ou è ment".split(),
    "dd": "ни ко ра ст ов ый".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long text, and duplicate IDs and rows."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", None, None),
        (9002, "", None, None),
        (9003, " \t\n", "aa", "web"),
        (9004, "12 + 34 = 46", "bb", "web"),
        (9005, generate_text(9005, 60_000), "aa", "books"),
        (9006, generate_text(9006, 30), "aa", None),
        (9006, generate_text(9006, 30), "aa", None),
        (9006, generate_text(9007, 30, "bb"), "bb", "web"),
        (None, generate_text(9008, 30), "aa", "web"),
        (None, None, None, None),
        (-5, "Ünï 😀 <|endoftext|> it's\N{NBSP} so  \r\n x", None, "web"),
    ]


def table(spark, rows, schema: str):
    """Materialize rows in up to three partitions, adding extra columns with conflicting names."""
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    rows = [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
    return materialize(
        spark.createDataFrame(rows, f"{schema}, {extra_schema}").coalesce(3)
    )


def documents(spark, rows):
    """Build a ``table`` of documents. ``lang`` and ``source`` default to null."""
    return table(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles_of(text: str | None) -> set[tuple]:
    """Return the set of five-word shingles in the text."""
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[set[int]]:
    """Return the indices in each text's connected component, using all-pairs Jaccard similarity."""
    shingles = [*map(shingles_of, texts)]
    groups = [{index} for index in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return groups


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and return its token IDs."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
