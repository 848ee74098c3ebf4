"""Pure-Python reference implementation of the license scan. Only the pattern tables are shared with production."""

import regex

from tallyline.llm import license_rules as known
from tallyline.llm.license_scan import (
    KEYWORD_SCAN_PATTERN,
    SENTENCE_END_PATTERN,
    TAG_LINE_PATTERN,
)


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return regex.sub(pattern, regex.sub(r"\$(\d)", r"\\g<\1>", replacement), text)


def _normalise_sentence(sentence: str) -> str:
    text = regex.sub(r"n['’]t\b", " not", sentence.lower())
    text = " ".join(regex.findall(r"(?:[\p{L}\p{N}+©]|(?<=\d)\.(?=\d))+", text))
    for pattern, replacement in known.SPELLING_REPLACEMENTS:
        text = _regexp_replace(text, pattern, replacement)
    return text


def _skip_leading_words(text: str, word_pattern: str) -> str:
    while match := regex.match(rf" (?:{word_pattern})\b", text):
        text = text[match.end() :]
    return text


def _split_leading_license(text: str) -> tuple[str | None, str]:
    """Return the license named right after the leading space, or None, and the remaining text."""
    for license, name_pattern in known.NAME_PATTERNS.items():
        if match := regex.match(rf" (?:{name_pattern})\b(?!\.\d)", text):
            return license, _skip_leading_words(
                text[match.end() :], known.NAME_SUFFIXES
            )
    return None, text


def _extract_granted_licenses(text: str) -> list[str]:
    licenses = []
    for grant_match in regex.finditer(known.GRANT_PATTERN, text):
        license, rest = _split_leading_license(
            _skip_leading_words(text[grant_match.end() :], known.ARTICLES)
        )
        while license:
            licenses.append(license)
            license, rest = _split_leading_license(
                _skip_leading_words(
                    _skip_leading_words(rest, known.CONJUNCTIONS), known.ARTICLES
                )
            )
    return list(dict.fromkeys(licenses))


def _remove_negated_text(text: str) -> str:
    words = text.split(" ")
    output_words = []
    negated = False
    for i, word in enumerate(words):
        lookahead = " ".join(words[i : i + 2])
        if regex.match(
            rf"(?:{known.CONTRASTS if negated else known.NEGATIONS})\b", lookahead
        ):
            negated = not negated
            output_words.append("not" if negated else word)
        elif not negated:
            output_words.append(word)
    return " ".join(output_words)


def _extract_tags(sentence: str) -> list[str]:
    _, *expression = regex.split("(?i)spdx-license-identifier:", sentence)
    tokens = regex.findall(r"\w[\w.+-]*", "".join(expression))
    tags = []
    for operator, tag in zip(["or", *map(str.lower, tokens[1::2])], tokens[::2]):
        if operator not in ("or", "and", "with"):
            break
        variants = {
            tag.lower(),
            f"{tag.lower()}-only",
            tag.lower().replace("+", "-or-later"),
        }
        if operator != "with":
            tags.append(
                next(
                    (
                        license
                        for license in known.NAME_PATTERNS
                        if license.lower() in variants
                    ),
                    tag,
                )
            )
    return tags


def _extract_identifiers(sentence: str) -> list[str]:
    text = _normalise_sentence(sentence)

    def find_first_match(patterns: dict[str, str]) -> list[str]:
        return [
            key for key, pattern in patterns.items() if regex.search(pattern, text)
        ][:1]

    title, suffix = _split_leading_license(" " + text.removeprefix("the "))
    return (
        [f"tag:{license}" for license in _extract_tags(sentence)]
        or find_first_match(known.CLAUSE_PATTERNS)
        or [f"title:{title}"]
        * bool(title and regex.fullmatch(known.TITLE_SUFFIX_PATTERN, suffix))
        or [
            f"grant:{license}"
            for license in _extract_granted_licenses(_remove_negated_text(text))
        ]
        or ["public-domain"]
        * bool(regex.search(known.DEDICATION_PATTERN, _remove_negated_text(text)))
        or find_first_match(known.NOTICE_PATTERNS)
        or [
            (
                "denial"
                if _extract_granted_licenses(text)
                or regex.search(known.DEDICATION_PATTERN, text)
                else "unknown"
            )
        ]
    )


def scanned(text: str | None) -> tuple[list[str], list[str]]:
    """Return the identifiers of the legal sentences in ``text`` and the detected licenses."""
    sentences = regex.split(
        SENTENCE_END_PATTERN,
        _regexp_replace(text or "", TAG_LINE_PATTERN, "\n\n$0\n\n"),
    )
    identifiers = [
        identifier
        for sentence in sentences
        if regex.search(KEYWORD_SCAN_PATTERN, sentence)
        for identifier in _extract_identifiers(sentence)
    ]
    sequence = " ".join(identifiers)
    for rule, license in known.RULES:
        sequence = _regexp_replace(sequence, rf"(?<!\S){rule}(?!\S)", f"<{license}>")
    return identifiers, sorted(
        {token[1:-1] for token in sequence.split() if token.startswith("<")}
    )
