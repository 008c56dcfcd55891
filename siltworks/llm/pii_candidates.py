"""Generate candidate PII spans and extract their features in pure Spark SQL.

The patterns favour recall over precision, and their spans may overlap. All of them run in linear
time with bounded stack depth on any input.
"""

from __future__ import annotations

from typing import NamedTuple

from siltworks.llm.sql_arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_DIGITS_SQL = "regexp_replace(value, '[^0-9]+', '')"
_LUHN_SQL = f"""aggregate(
    transform(split(reverse(concat('0', left({_DIGITS_SQL}, 32))), ''), (digit, place) ->
        int(digit) * (1 + place % 2) - IF(place % 2 = 1 AND int(digit) > 4, 9, 0)),
    0, (total, term) -> total + term) % 10 = 0"""
_MOD_97_SQL = """aggregate(
    regexp_extract_all(concat(substr(value, 5, 40), left(value, 4)), '[0-9A-Z]', 0), 0,
    (rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"""


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII, with a cheap SQL prefilter (``hint``) that all matches pass.

    If ``certain_if`` is set, matches that satisfy it are definite PII and the rest are dropped.
    Otherwise, matches are scored by the classifier.
    """

    kind: str
    pattern: str
    hint: str = "has_digit"
    certain_if: str | None = None


CANDIDATE_GENERATORS = (
    # Standard formats. The lookbehinds only skip positions where no leftmost match can start.
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(body, '@')",
        certain_if="true",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        certain_if="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) < 256, false))",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        certain_if=f"length({_DIGITS_SQL}) BETWEEN 14 AND 19 AND {_LUHN_SQL}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain_if=f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
    # Looser patterns, which also produce many false positives.
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,4}",
        hint=r"body RLIKE r'at[\])]' OR contains(body, 'dot')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint="contains(body, ':')",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9(+])(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"(?!\w)",
    ),
    CandidateGenerator(
        "phone", r"0(?<![\w+.-]0)[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"[0-9](?<!\w.)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:] ?["\x27]?)[\w/+][\w/+!@#$%^&*-]{4,200}[\w/+]={0,2}""",
        hint="contains(body, '=') OR contains(body, ':')",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=AKIA|[A-Za-z_-]*+[0-9])[\w-]++",
        hint="has_digit OR contains(body, 'AKIA')",
    ),
)

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": r"\bip|host|client|server|address|adresse|direcci",
    "card": "card|visa|amex|payment|karte|carte|tarjeta",
    "phone": "phone|call|t[eé]l|mobil|cell|fax|whatsapp|ruf|appel|llam",
    "national_id": "ssn|social security|taxpayer|tax id|national id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "passw|pwd|secret|token|key|bearer|credential|kennwort|mot de passe|contrase|clave",
}
# Keywords that precede a non-PII number or code, and units that follow one.
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|tracking|serial|isbn|sku|part|item|version|build|commit|checksum|sha[0-9]|md5|"
    "uuid|timestamp|total|ticket|reference|bestell|rechnung|commande|facture|pedido"
)
_UNIT_PATTERN = r"^ ?(%|€|(usd|eur|bytes|ms|km|kg|views|points|units)\b)"
_SECRET_PREFIX_PATTERN = "^(AKIA|ASIA|AIza|gh[pousr]_|[sr]k[_-]|xox[abp]-)"

_KIND_CONTEXT_CASES = " ".join(
    f"WHEN '{kind}' THEN before RLIKE r'{pattern}'"
    for kind, pattern in _CONTEXT_PATTERNS.items()
)

# Each feature is a small integer computed from a span's ``kind`` and ``value`` and the lowercased
# context ``before`` and ``after`` it.
FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "length": "length(value)",
    "digits": f"length({_DIGITS_SQL})",
    "small_letters": "length(regexp_replace(value, '[^a-z]+', ''))",
    "capitals": "length(regexp_replace(value, '[^A-Z]+', ''))",
    "groups": "regexp_count(value, '[0-9A-Za-z]+')",
    "mixed_neighbours": "regexp_count(value, '[0-9][A-Za-z]|[A-Za-z][0-9]')",
    "bracketed": r"value RLIKE r'^\+|[(\[]'",
    "card_range": "value RLIKE '^[3-6]'",
    "passes_luhn": _LUHN_SQL,
    "passes_mod_97": _MOD_97_SQL,
    "hexadecimal": "value RLIKE '^[0-9A-Fa-f-]+$'",
    "date_or_time": "value RLIKE '^[0-3]?[0-9][:./-][0-5]?[0-9][:./-]([12][09])?[0-9]{2}$'",
    "key_prefix": f"value RLIKE '{_SECRET_PREFIX_PATTERN}'",
    "known_domain": r"value RLIKE r'\b(com|org|net|edu|gov|io|uk|de|fr|es)$'",
    "own_cue": f"CASE kind {_KIND_CONTEXT_CASES} END",
    "harmless_cue": f"before RLIKE '{_NON_PII_CONTEXT_PATTERN}'",
    "unit_follows": f"after RLIKE r'{_UNIT_PATTERN}'",
    "assigned": r"""before RLIKE r'[=:] ?["\x27]?$'""",
    "part_of_more": r"before RLIKE r'(\w[/.-]|[/$€#])$' OR after RLIKE r'^[/.-]\w'",
}


def candidates_sql(text: str) -> str:
    """Return SQL for the array of candidate spans in ``text``.

    Each span has ``kind``, ``start``, exclusive ``stop``, ``certain`` and ``features``. Offsets are
    zero-based and count code points. ``features`` is null for spans marked ``certain``.
    """
    matches = f"concat({', '.join(map(_matches, CANDIDATE_GENERATORS))})"
    features = ", ".join(f"least(int({sql}), 99)" for sql in FEATURES.values())
    feature_array = f"array({features})"
    for field in ("kind", "value", "before", "after"):
        feature_array = let(field, f"span.{field}", feature_array)
    spans = f"""transform({matches}, span -> named_struct(
        'kind', span.kind, 'start', span.stop - length(span.value), 'stop', span.stop,
        'certain', span.certain, 'features', IF(span.certain, NULL, {feature_array})))"""
    return let(
        "body", f"coalesce({text}, '')", let("has_digit", "body RLIKE '[0-9]'", spans)
    )


def _matches(generator: CandidateGenerator) -> str:
    """Return SQL for a generator's regex matches, with their end offsets and context.

    Spark does not report match offsets, so they are computed as a running sum of the lengths of
    the matches and the gaps between them.
    """
    pattern = f"r'{generator.pattern}'"
    offset_deltas = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    spans = f"""transform({prefix_scan(offset_deltas, "{a} + {b}")}, (stop, i) -> named_struct(
        'kind', '{generator.kind}', 'value', found[i], 'stop', stop,
        'certain', {generator.certain_if is not None},
        'before', lower(right(gaps[i], 28)), 'after', lower(left(gaps[i + 1], 10))))"""
    if generator.certain_if:
        spans = f"filter({spans}, match -> {let('value', 'match.value', generator.certain_if)})"
    spans = (
        f"IF(size(found) = 0, array(), {let('gaps', f'split(body, {pattern})', spans)})"
    )
    matches = let("found", f"regexp_extract_all(body, {pattern}, 0)", spans)
    return f"IF({generator.hint}, {matches}, array())"
