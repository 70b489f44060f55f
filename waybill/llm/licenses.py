"""Detect licences by sentence matching, using column expressions and no shuffle.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). Each text is split into sentences. Those containing a legal keyword
are normalised and replaced by the identifiers of the known sentences they match. Rules are then
applied in order to the identifier sequence. Each rule consumes its match, so that BSD-3-Clause is
not also reported as BSD-2-Clause.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    trim,
    upper,
    when,
)

from waybill.llm.rows import doc_id_col, text_col

UNKNOWN = "UNKNOWN"
_PROSE_MARKER = "~"

LEGAL_KEYWORD_PATTERN = (
    r"(?i)(?<![a-z])(?:(?:un|sub)?licen[cs]|liab(?:le|ility)|copyright|rights\W+reserved|warrant"
    r"|redistribut|permission|public\W+domain|creative\W+commons|cc[- ]by|cc0|[al]?gpl(?![a-uw-z])"
    r"|misrepresent|advertising\W+materials|source\W+distribution)"
)

# A sentence ends at terminal punctuation, at a blank line, or before a line that starts a notice.
SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?i:v|inc|ltd|corp|co)\.)\s+|\n[^\p{L}\p{N}\n]*+\n"
    r"|\n(?=[^\p{L}\n]{0,8}(?:SPDX-|Copyright|Licen[cs]ed|Released|Permission|Redistribution))"
)

# Applied in order to the lowercased sentence. Only words and version numbers remain.
NORMALISATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    (r"(?<![\w.])(\d)(?![\w.])", "$1.0"),
    (r"(?:lesser|library) general public license", "lgpl"),
    (r"affero general public license", "agpl"),
    (r"general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons attribution", "cc by"),
    (r"\bnon ?commercial\b(?! and)", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" +", " "),
)

_GRANT_PATTERN = (
    r"(?:licensed|released|distributed|published|available|provided|shared|offered|it)"
)
_LICENSED_UNDER_PATTERN = (
    rf"\b(?:{_GRANT_PATTERN} under|licenses this file to you under|governed by|subject to the terms of"
    r"|under the terms of|license identifier|^license) (?:\S+ ){0,12}?"
)
_VERSION_PATTERN = r"(?:[a-z]+ ){0,12}?(\d\.\d)"
_OR_LATER_PATTERN = r"(?: of the license)? or(?: at your option)?(?: any)? later"

# A negated grant ("not licensed under ...") must not count as a match for the licence it names.
NEGATION_PATTERN = (
    rf"\b(?:not|never|no longer|isn t) (?:be |been )?{_GRANT_PATTERN} under\b"
)

# Known sentences as (identifier, regex over normalised text). Identifiers may use capture groups.
SENTENCE_PATTERNS = (
    ("COPYRIGHT", r"^copyright (?:c )?\d{4}"),
    ("RESERVED", r"\ball rights reserved\b"),
    (
        "NAMES_MIT",
        rf"{_LICENSED_UNDER_PATTERN}mit(?: style)? licenses?\b|\b(?:identifier|^license) mit\b",
    ),
    ("NAMES_ISC", rf"{_LICENSED_UNDER_PATTERN}isc\b"),
    ("NAMES_ZLIB", rf"{_LICENSED_UNDER_PATTERN}zlib\b"),
    ("NAMES_UNLICENSE", rf"{_LICENSED_UNDER_PATTERN}unlicense\b"),
    (
        "NAMES_BSD:$1$2",
        rf"{_LICENSED_UNDER_PATTERN}(?:bsd ([234])\.0 clause|([234])\.0 clause bsd)",
    ),
    (
        "NAMES_APACHE:$1",
        rf"{_LICENSED_UNDER_PATTERN}apache (?:software )?(?:license )?(\d\.\d)",
    ),
    ("NAMES_PUBLIC:$1-$2", rf"{_LICENSED_UNDER_PATTERN}([em]pl) (\d\.\d)"),
    ("NAMES_GNU:$1", rf"{_LICENSED_UNDER_PATTERN}([al]?gpl)\b"),
    ("GNU_VERSION:$1", rf"\b[al]?gpl {_VERSION_PATTERN}"),
    ("OR_LATER", rf"\b[al]?gpl {_VERSION_PATTERN}{_OR_LATER_PATTERN}"),
    (
        "NAMES_CC:$1:$2",
        rf"{_LICENSED_UNDER_PATTERN}cc (by(?: nc)?(?: sa| nd)?)\b(?: license)?(?: (\d\.\d))?",
    ),
    ("NAMES_CC0", rf"{_LICENSED_UNDER_PATTERN}cc0\b"),
    (
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        r"copyright notice and this permission notice (?:\S+ ){0,5}?shall be included",
    ),
    (
        "ISC_GRANT",
        r"permission to use copy modify and(?: or)? distribute this software for any",
    ),
    (
        "BSD_GRANT",
        r"redistribution and use in source and binary forms with or without modif",
    ),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD_ENDORSE",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ZLIB_GRANT",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB_ORIGIN", r"the origin of this software must not be misrepresented"),
    ("APACHE_COPY", r"you may obtain a copy of the license at"),
    ("GNU_COPY", r"you should have received a copy of the gnu [al]?gpl"),
    ("GNU_DETAILS", r"see the gnu [al]?gpl for more details"),
    ("UNENCUMBERED", r"this is free and unencumbered software"),
    (
        "PUBLIC_DOMAIN",
        r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("AS_IS", r"\b(?:provided|distributed) (?:\S+ ){0,9}?as is\b"),
    ("NO_WARRANTY", r"in the hope that it will be useful but without any warranty"),
    ("NO_LIABILITY", r"\bin no event (?:shall|will) "),
)

# Licence rules as (name, identifier sequence), most specific first. Names may use capture groups.
RULES = (
    ("BSD-4-Clause", r"BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSE"),
    ("BSD-3-Clause", r"BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"),
    ("BSD-2-Clause", r"BSD_GRANT BSD_SOURCE BSD_BINARY"),
    ("BSD-$1-Clause", r"NAMES_BSD:(\d)"),
    ("MIT", r"MIT_GRANT MIT_NOTICE|NAMES_MIT"),
    ("MIT-0", r"MIT_GRANT AS_IS"),
    ("ISC", r"ISC_GRANT AS_IS|NAMES_ISC"),
    ("Zlib", r"ZLIB_GRANT ZLIB_ORIGIN|NAMES_ZLIB"),
    ("Apache-$1", r"NAMES_APACHE:(\S+)"),
    ("$1", r"NAMES_PUBLIC:(\S+)"),
    ("$1-$2-or-later", r"NAMES_GNU:(\w+) GNU_VERSION:(\S+) OR_LATER"),
    ("$1-$2-only", r"NAMES_GNU:(\w+) GNU_VERSION:(\S+)"),
    ("$1", r"NAMES_GNU:(\w+)"),
    ("CC-$1-$2", r"NAMES_CC:([A-Z-]+):(\S+)"),
    ("CC-$1", r"NAMES_CC:([A-Z-]+):"),
    ("CC0-1.0", r"NAMES_CC0"),
    ("Unlicense", r"UNENCUMBERED PUBLIC_DOMAIN|NAMES_UNLICENSE"),
    ("Public-Domain", r"PUBLIC_DOMAIN"),
)

# Reported when a text reserves all rights and no licence rule matches.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

PatternTable = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentence_patterns: PatternTable = SENTENCE_PATTERNS,
    rules: PatternTable = RULES,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``status`` and the supporting ``sentence_ids`` per row.

    The full text is scanned. Licences are deduplicated and listed in order of appearance, using
    SPDX identifiers where available. ``status`` is ``recognised`` if a licence is found,
    ``unknown`` if there are legal sentences but no rule matches, and ``none`` otherwise, including
    for null and empty texts.
    """
    text = text_col(text_column)
    classified_sentences = transform(
        split(text, SENTENCE_END_PATTERN),
        lambda sentence: _classify_sentence(sentence, sentence_patterns),
    )
    id_sequence = when(
        text.rlike(LEGAL_KEYWORD_PATTERN), array_join(classified_sentences, " ")
    ).otherwise("")
    # The explode stops Catalyst from inlining the text scan into every expression that uses it.
    scanned_docs = docs.select(
        doc_id_col(id_column), explode(array(id_sequence)).alias("sequence")
    )

    rewritten_sequence = col("sequence")
    for name, pattern in rules:
        rewritten_sequence = regexp_replace(
            rewritten_sequence, rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>"
        )
    matched_licenses = col("granted")
    sentence_ids = col("sentence_ids")
    is_reserved_only = (size(matched_licenses) == 0) & array_contains(
        sentence_ids, "RESERVED"
    )
    licenses = when(is_reserved_only, lit([ALL_RIGHTS_RESERVED])).otherwise(
        matched_licenses
    )
    status = when(size(licenses) > 0, "recognised").when(
        size(sentence_ids) > 0, "unknown"
    )
    return scanned_docs.withColumns(
        {
            "granted": array_distinct(
                regexp_extract_all(rewritten_sequence, lit("<([^>]+)>"))
            ),
            "sentence_ids": regexp_extract_all(
                "sequence", lit(f"([^ {_PROSE_MARKER}]+)")
            ),
        }
    ).select(
        "doc_id",
        licenses.alias("licenses"),
        status.otherwise("none").alias("status"),
        sentence_ids,
    )


def _classify_sentence(sentence: Column, sentence_patterns: PatternTable) -> Column:
    """Return the identifiers that a sentence matches.

    Non-legal prose yields a marker that interrupts a rule match. List numbers and separator lines
    yield null, so rules can match across them.
    """

    def match_identifiers(normalised: Column) -> Column:
        matches = [
            when(
                normalised.rlike(pattern),
                _format_identifier(template, pattern, normalised),
            )
            for template, pattern in sentence_patterns
        ]
        matched_ids = when(
            ~normalised.rlike(NEGATION_PATTERN), concat_ws(" ", *matches)
        ).otherwise("")
        return regexp_replace(matched_ids, "^$", UNKNOWN)

    normalised = reduce(
        lambda acc, rule: regexp_replace(acc, *rule),
        NORMALISATION_RULES,
        lower(sentence),
    )
    identifiers = transform(array(trim(normalised)), match_identifiers)[0]
    return when(sentence.rlike(LEGAL_KEYWORD_PATTERN), identifiers).when(
        sentence.rlike(r"\p{L}{2}"), _PROSE_MARKER
    )


def _format_identifier(template: str, pattern: str, normalised: Column) -> Column:
    if "$" not in template:
        return lit(template)
    identifier = regexp_replace(
        regexp_extract(normalised, pattern, 0), f"^(?:{pattern})$", template
    )
    return translate(upper(identifier), " ", "-")
