"""Finding licence notices through a positional index of their rarest words, with built-in functions only.

Each template is indexed under its words of highest inverse document frequency, with their offsets in it. Where a
text has such a word, position minus offset says where the template would have to start. A start that two
postings agree on is verified word by word, mandatory key phrases included.

A template gets enough postings that two survive any changes that a match may have. The frequencies therefore
decide how much is verified, never what is found. The index is as small as the templates and is part of the plan,
so the scan needs neither a join nor a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    forall,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tillroll.functions.columns import alias_columns
from tillroll.llm.corpus import optimizer_barrier, select_id_and_text, bind_once
from tillroll.llm.licence_notices import FAMILY_NAMES, NOTICES, Template

LICENCE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEMPLATES = FAMILY_NAMES + NOTICES

Postings = dict[str, list[tuple[int, int]]]
"""For a word, the numbers of the templates indexed under it and its offsets there."""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words`` and the ``matches`` in its whole text, in order of position.

    Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case. A match gives the number
    of its ``template``, its ``label``, its ``start`` in words from 0, and as ``score`` the share of the template's
    words that stand in their place. Words may be replaced, outside the key phrases, but not added or left out.
    Passing the ``idf`` of an earlier corpus saves one pass over the texts.

    A null text has no words and no matches. Each row is scanned on its own, so null and repeated ids pass through;
    other columns are ignored.
    """
    postings = build_index(
        templates,
        min_score,
        compute_licence_word_idf(docs, templates) if idf is None else idf,
    )
    split = select_id_and_text(docs).select(
        "doc_id", optimizer_barrier(words=_split_text_column())
    )
    words = col("words")
    library = array(*map(_template_literal, templates))
    verified = transform(
        _find_candidate_starts(words, postings),
        lambda place: _verify_match(words, library, place),
    )
    matches = F.filter(verified, lambda match: match["score"] >= min_score)
    return split.select(
        "doc_id", size(words).cast("bigint").alias("n_words"), matches.alias("matches")
    )


def compute_licence_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """The inverse document frequency of every word of the templates, over all texts and the templates themselves."""
    holders = Counter(
        chain.from_iterable(set(_split_words(template.text)) for template in templates)
    )
    held = array_intersect(_split_text_column(), _string_array_literal(sorted(holders)))
    # Every text also holds the empty word, whose count is thus the number of texts.
    counted = (
        select_id_and_text(docs)
        .select(explode(array_append(held, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    holders.update(dict(counted.collect()))
    total = holders.pop("", 0) + len(templates)
    return {word: math.log(total / count) for word, count in holders.items()}


def build_index(
    templates: Sequence[Template], min_score: float, idf: Mapping[str, float]
) -> Postings:
    """Index each template under its rarest words, until two of them are sure to be in any match."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words, mandatory = _split_words(template.text), _mandatory_offsets(template)
        may_change = sum(kept / len(words) >= min_score for kept in range(len(words)))
        sure = 0
        for offset in sorted(range(len(words)), key=lambda offset: -idf[words[offset]]):
            postings[words[offset]].append((number, offset))
            if offset in mandatory or not may_change:
                sure += 1
            else:
                may_change -= 1
            if sure == 2:
                break
        else:
            raise ValueError(
                f"a match of {template.text!r} must keep at least two words"
            )
    return dict(postings)


def _find_candidate_starts(words: Column, postings: Postings) -> Column:
    """The distinct (start, template) that at least two postings point to."""
    lists = (
        ", ".join(f"array({number}, {offset})" for number, offset in places)
        for places in postings.values()
    )
    index = map_from_arrays(
        _string_array_literal(list(postings)),
        array(*(expr(f"array({places})") for places in lists)),
    )

    def implied_starts(word: Column, position: Column) -> Column:
        def start_of(posting: Column) -> Column:
            return struct(
                *alias_columns(start=position - posting[1], template=posting[0])
            )

        return when(word.isin(list(postings)), transform(index[word], start_of))

    def twice(starts: Column) -> Column:
        return F.filter(
            starts,
            lambda place, rank: (place == get(starts, rank + 1))
            & (place["start"] >= 0),
        )

    return array_distinct(
        bind_once(
            sort_array(flatten(array_compact(transform(words, implied_starts)))), twice
        )
    )


def _verify_match(words: Column, library: Column, place: Column) -> Column:
    """The match at ``place``, or null if a key phrase is not there."""
    template = library[place["template"]]
    length = size(template["words"])

    def judge(in_place: Column) -> Column:
        score = size(array_remove(in_place, False)) / length
        match = alias_columns(
            template=place["template"],
            label=template["label"],
            start=place["start"],
            score=score,
        )
        return when(
            forall(template["mandatory"], lambda offset: in_place[offset]),
            struct(*match),
        )

    found = F.slice(words, place["start"] + 1, length)
    return bind_once(
        zip_with(
            found, template["words"], lambda word, wanted: word.eqNullSafe(wanted)
        ),
        judge,
    )


def _template_literal(template: Template) -> Column:
    mandatory = f"array({', '.join(map(str, sorted(_mandatory_offsets(template))))})"
    return struct(
        *alias_columns(
            label=lit(template.label),
            words=_string_array_literal(_split_words(template.text)),
            mandatory=mandatory,
        )
    )


def _mandatory_offsets(template: Template) -> set[int]:
    words = _split_words(template.text)
    offsets = set()
    for phrase in map(_split_words, template.key_phrases or [template.text]):
        starts = [
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"the key phrase {' '.join(phrase)!r} is not in {template.text!r}"
            )
        offsets.update(range(starts[0], starts[0] + len(phrase)))
    return offsets


def _split_words(text: str) -> list[str]:
    return re.findall(LICENCE_WORD_PATTERN, text.encode().lower().decode())


def _split_text_column() -> Column:
    """The matches of ``LICENCE_WORD``. One translation and a plain split find them far faster than the pattern."""
    changed = "".join(
        sign for sign in map(chr, range(128)) if _split_words(sign) != [sign]
    )
    plain = translate(
        col("text"),
        changed,
        "".join("".join(_split_words(sign)) or " " for sign in changed),
    )
    return array_remove(F.split(coalesce(plain, lit("")), " "), "")


def _string_array_literal(words: Sequence[str]) -> Column:
    return F.split(lit(" ".join(words)), " ")
