"""Guess the legacy code page of non-Unicode files.

A naive Bayes model scores every byte above 127 in the file. For each language and code page, it estimates the
likelihood of the decoded character given the preceding byte: Latin alphabets have isolated accented letters among
ASCII ones, other scripts have entirely non-ASCII words, and an uppercase letter rarely follows a lowercase one.
"""

import math
from functools import cache
from itertools import product

from pyspark.sql import DataFrame

from quayside.functions.paths import is_delimited
from quayside.functions.sql import (
    aggregate,
    case_by_value,
    first_matching_label,
    literal,
)
from quayside.functions.text import count_invalid_sequences, latin1
from quayside.operators.files.encodings import (
    SAMPLE_BYTES,
    profile_bytes,
    detect_encodings,
)
from quayside.runtime.frames import local_frame
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.runtime.windows import running, sum_before
from quayside.sources.drop import Drop

_WESTERN_CODE_PAGES = ("windows-1252", "iso-8859-15", "cp850", "mac-roman")
_CENTRAL_CODE_PAGES = ("windows-1250", "iso-8859-2", "cp852")

# Maps each language to its non-ASCII letters (most frequent first) and the code pages used to encode it.
LANGUAGES = {
    "spanish": ("óíáéñúü", _WESTERN_CODE_PAGES),
    "french": ("éàèêçôîùûâëïœ", _WESTERN_CODE_PAGES),
    "german": ("üäöß", _WESTERN_CODE_PAGES),
    "portuguese": ("ãçéáíóêõúâôà", _WESTERN_CODE_PAGES),
    "nordic": ("äåöøæé", _WESTERN_CODE_PAGES),
    "polish": ("łęąóżśćńź", _CENTRAL_CODE_PAGES),
    "czech": ("íáěéřýžčšůúňťď", _CENTRAL_CODE_PAGES),
    "hungarian": ("éáöóőíüúű", _CENTRAL_CODE_PAGES),
    "turkish": ("ıüşçğö", ("windows-1254",)),
    "russian": (
        "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъё",
        ("windows-1251", "koi8-r", "cp866"),
    ),
    "greek": ("αοτεινρσπκμηυλςίάόέωγδήύθχώφβξζψ", ("windows-1253",)),
}
# Maps the code pages that a catalog supports to their catalog encoding names.
CATALOG_NAMES = {
    "windows-1250": "cp1250",
    "windows-1251": "cp1251",
    "windows-1252": "cp1252",
    "windows-1253": "cp1253",
    "windows-1254": "cp1254",
    "cp850": "cp850",
    "cp866": "cp866",
    "iso-8859-2": "iso8859_2",
    "koi8-r": "koi8_r",
    "mac-roman": "mac_roman",
}
_NON_LATIN_LANGUAGES = ("russian", "greek")
_COMMON_SYMBOLS = "€£°ºª«»¿¡“”‘’–—…·§©®±×½\xa0"

# Windows code pages are far more common than their ISO, DOS and Mac counterparts, and 1252 is the most common.
_CODE_PAGES = sorted({page for _, pages in LANGUAGES.values() for page in pages})
_PRIORS = {page: 5.0 if page.startswith("windows") else 1.0 for page in _CODE_PAGES} | {
    "windows-1252": 25.0
}
_CANDIDATES = [
    (language, page) for language, (_, pages) in LANGUAGES.items() for page in pages
]
_CONTEXTS = {
    "small": "pair RLIKE '^[a-z]'",
    "capital": "pair RLIKE '^[A-Z]'",
    "high": "ascii(pair) > 127",
}
_MODEL = "byte int, context string, scores array<double>, characters array<string>"

# Thresholds: the fraction of control bytes allowed in text, and invalid sequences per non-ASCII byte in damaged UTF-8.
_MAX_CONTROL_BYTE_RATIO = 0.02
_MAX_INVALID_UTF8_RATIO = 0.3


def guess_code_pages(drop: Drop) -> DataFrame:
    """Classify the ``content`` of each delimited file that is not valid UTF-8 and has no UTF-16 BOM.

    'binary' and 'damaged_utf8' files have no code page. For 'legacy' text, ``confidence`` is the probability that
    ``code_page`` decodes the file correctly, and ``runner_up`` is the best code page that decodes it differently.
    """
    drop = drop.where(is_delimited())
    non_unicode_files = profile_bytes(drop).where(
        "first_not_utf8 IS NOT NULL AND (mark = 'utf8') IS NOT FALSE"
    )
    ranked = _rank_code_pages(
        lookup(
            drop.lines(), non_unicode_files.select("file_id", "size_bytes"), "file_id"
        )
    )
    matching_weight = "aggregate(ranking, 0D, (sum, each) -> sum + IF(each.reading = ranking[0].reading, each.weight, 0))"
    total_weight = "aggregate(ranking, exp(element_at(scores, -1) - best), (sum, each) -> sum + each.weight)"
    return ranked.selectExpr(
        "file_id",
        "content",
        "ranking[0].page AS code_page",
        f"round({matching_weight} / {total_weight}, 4) AS confidence",
        "get(filter(ranking, each -> each.reading != ranking[0].reading), 0).page AS runner_up",
        "evidence_bytes",
    )


def resolve_encoding_names(drop: Drop, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Return each file's ``encoding`` from ``detect_encodings``, resolving 'other' to a specific encoding.

    Uses the most likely of ``CATALOG_NAMES`` for the same sample, or utf8 if the sample is binary or damaged UTF-8.
    """
    detected = detect_encodings(drop, sample_bytes)
    unresolved = detected.where("encoding = 'other'").selectExpr(
        "file_id", "sample_bytes AS size_bytes"
    )
    resolved = detected.where("encoding != 'other'").select("file_id", "encoding")
    if unresolved.isEmpty():
        return resolved
    lines = lookup(drop.lines(sample_bytes), unresolved, "file_id")
    with_offsets = running(
        lines, ["file_id"], ["line_no"], offset=sum_before("octet_length(line_bytes)")
    )
    sample = with_offsets.where("offset < size_bytes").selectExpr(
        "file_id",
        "size_bytes",
        "substring(line_bytes, 1, int(size_bytes - offset)) AS line_bytes",
    )
    catalog_name = case_by_value(
        "each.page", {page: literal(name) for page, name in CATALOG_NAMES.items()}
    )
    encoding_expr = f"coalesce(get(array_compact(transform(ranking, each -> {catalog_name})), 0), 'utf8') AS encoding"
    return resolved.union(
        stage(_rank_code_pages(sample).selectExpr("file_id", encoding_expr))
    )


def _rank_code_pages(lines: DataFrame) -> DataFrame:
    """Classify each file's content and, for legacy text, add a ``ranking`` of all code pages."""
    model = local_frame(lines.sparkSession, _build_model(), _MODEL)
    # The square root down-weights words repeated in every row, since repeats are not independent evidence.
    score_exprs = (
        f"coalesce(sum(sqrt(copies) * scores[{i}]), 0)"
        for i in range(len(_CANDIDATES) + 1)
    )
    decoded_hashes = (
        f"bit_xor(xxhash64(byte, context, characters[{i}]))"
        for i in range(len(_CODE_PAGES))
    )
    content_conditions = {
        "binary": f"sum(IF(byte < 32, copies, 0)) > size_bytes * {_MAX_CONTROL_BYTE_RATIO}",
        "damaged_utf8": f"sum(broken) < sum(IF(byte > 127, copies, 0)) * {_MAX_INVALID_UTF8_RATIO}",
    }
    scored = aggregate(
        lookup(_count_bytes_by_context(lines), model, ["byte", "context"], "left"),
        ["file_id", "size_bytes"],
        f"array({', '.join(score_exprs)}) AS scores",
        f"array({', '.join(decoded_hashes)}) AS readings",
        f"{first_matching_label(content_conditions, 'legacy')} AS content",
        "sum(IF(byte > 127, copies, 0)) AS evidence_bytes",
    )
    ranking = f"sort_array(array({', '.join(map(_code_page_weight_expr, _CODE_PAGES))}), FALSE)"
    return scored.selectExpr(
        "*",
        "array_max(scores) AS best",
        f"IF(content = 'legacy', {ranking}, NULL) AS ranking",
    )


def _count_bytes_by_context(lines: DataFrame) -> DataFrame:
    """Count control and non-ASCII bytes by file and context, along with invalid UTF-8 sequences (``broken``)."""
    pair_pattern = literal(r"(?s)(?=(.[\x00-\x08\x0E-\x1F\x80-\xFF]))")
    byte_pairs = lines.selectExpr(
        "file_id",
        "size_bytes",
        f"{count_invalid_sequences('line_bytes')} AS broken",
        f"regexp_extract_all(concat(' ', {latin1('line_bytes')}), {pair_pattern}) AS pairs",
    )
    return aggregate(
        byte_pairs.selectExpr("*", "posexplode(pairs) AS (place, pair)"),
        [
            "file_id",
            "size_bytes",
            "ascii(substring(pair, 2)) AS byte",
            f"{first_matching_label(_CONTEXTS, 'other')} AS context",
        ],
        "count(*) AS copies",
        "sum(IF(place = 0, broken, 0)) AS broken",
    )


def _code_page_weight_expr(page: str) -> str:
    """Build a SQL struct with the code page's weight across its languages and a hash of the decoded characters."""
    likelihoods = [
        f"exp(scores[{i}] - best)"
        for i, (_, candidate_page) in enumerate(_CANDIDATES)
        if candidate_page == page
    ]
    weight = f"({' + '.join(likelihoods)}) * {_PRIORS[page] / len(likelihoods)}D"
    return f"struct({weight} AS weight, '{page}' AS page, readings[{_CODE_PAGES.index(page)}] AS reading)"


@cache
def _build_model() -> list[dict]:
    """Build a row per byte and context: log-probabilities by candidate (uniform baseline last) and decoded characters."""
    contexts = (*_CONTEXTS, "other")
    totals = {}
    for language, (letters, _) in LANGUAGES.items():
        expected_pairs = product(letters + letters.upper() + _COMMON_SYMBOLS, contexts)
        totals[language] = sum(
            _character_weight(character, context, language)
            for character, context in expected_pairs
        )
    rows = []
    for byte, context in product(range(128, 256), contexts):
        characters = {
            page: bytes([byte]).decode(page, "replace") for page in _CODE_PAGES
        }
        probabilities = [
            _character_weight(characters[page], context, lang) / totals[lang]
            for lang, page in _CANDIDATES
        ]
        scores = [
            math.log(probability)
            for probability in (*probabilities, 1 / 128 / len(contexts))
        ]
        rows.append(
            {
                "byte": byte,
                "context": context,
                "scores": scores,
                "characters": list(characters.values()),
            }
        )
    return rows


def _character_weight(character: str, context: str, language: str) -> float:
    letters, _ = LANGUAGES[language]
    if character.lower() not in letters:
        return (
            0.02
            if character in _COMMON_SYMBOLS
            else 0.001 if character.isalpha() else 0.0001
        )
    weight = 3 / (letters.index(character.lower()) + 3)
    if character.isupper():
        weight *= 0.005 if context == "small" else 0.1
    if language in _NON_LATIN_LANGUAGES:
        return weight * {"high": 1.0, "other": 0.3}.get(context, 0.001)
    return weight * {"small": 1.0, "high": 0.05}.get(context, 0.3)
