"""Synthetic labelled sentences for training the span classifier without annotated data.

Each sentence contains one randomly filled template after an optional prefix, surrounded by filler
words. All values are synthetic. In a template, ``#`` is a digit, ``?`` a lowercase letter, ``^`` an
uppercase letter, ``~`` a hexadecimal digit, ``*`` a letter or digit, and ``!`` an uppercase letter
or digit.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import literal

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
    "!": string.ascii_uppercase + string.digits[2:8],
}


class ExampleFamily(NamedTuple):
    """Value templates for one ``kind`` (``None`` for non-PII), with their prefixes and suffixes.

    Alternatives are separated by ``|`` and may be empty.
    """

    kind: str | None
    formats: str
    leads: str = ""
    trails: str = ""


EXAMPLE_FAMILIES = (
    ExampleFamily(
        "email",
        "???? at ????? dot com|???.???? [at] ???? [dot] org|?????##(at)????.de|???[at]?????.net",
        "||write to |contact: |e-mail ",
    ),
    ExampleFamily(
        "ip",
        "2001:~~~:~~~~:~~::~~~~|2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~|fe80::~~~~:~~~:~~~~",
        "||client |IP address: ",
    ),
    ExampleFamily(
        "card",
        "4###############|5###############|################|4### #### #### ####|"
        "5###-####-####-####|4###.####.####.####|37## ###### #####",
        "|||card number: |Visa |Kreditkarte |tarjeta ",
    ),
    ExampleFamily(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####|1-###-###-####|"
        "0# ## ## ## ##|0## #### ####|0### #######",
        "||call |Tel. |phone: |fax |teléfono ",
    ),
    ExampleFamily("phone", "##########|### ### ####", "call |Tel. |phone: |mobile "),
    ExampleFamily("national_id", "###-##-####", "|SSN: |social security number "),
    ExampleFamily("national_id", "#########|### ## ####", "SSN |ssn: |tax id "),
    ExampleFamily(
        "iban",
        "DE## #### #### #### #### ##|FR#########################|GB## ^^^^ #### #### #### ##|"
        "ES######################",
        "|IBAN |IBAN: |account |Konto ",
    ),
    ExampleFamily(
        "secret",
        f"AKIA{'!' * 16}|AKIA{'^' * 16}|ghp_{'*' * 36}|sk_live_{'*' * 24}|AIza{'*' * 35}",
        "|||key |token: ",
    ),
    ExampleFamily(
        "secret",
        f"{'~' * 16}|{'~' * 32}|{'~' * 40}|{'*' * 12}|{'*' * 24}|{'!' * 32}|^?????##|????????",
        'password=|password: |pwd = "|token = "|api_key=|SECRET_KEY="|Passwort: |Bearer ',
    ),
    ExampleFamily(
        None,
        "################|4###############|#############|##########|#########|###-###-####|"
        "####-####-####-####|^^##############",
        "order |order no. |invoice: |tracking number |serial |ISBN |part |Bestellung |ticket #",
    ),
    ExampleFamily(
        None, "##########|#########|1############|978##########|##################"
    ),
    ExampleFamily(
        None,
        "################|##########|#########",
        "|total ",
        " bytes| ms| USD| views",
    ),
    ExampleFamily(
        None, "################|##########|###-##-####", "3.|0.|/files/|www.site.org/p/"
    ),
    ExampleFamily(
        None, "0#.0#.20##|0#/1#/19##|0#-1#-20##|1#:3#:4#|0#:2#:0#|0# ##|0#.##|0### ##"
    ),
    ExampleFamily(
        None,
        f"{'~' * 32}|{'~' * 40}|{'~' * 64}",
        "|commit |sha256: |checksum=|md5 |build: ",
    ),
    ExampleFamily(None, "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~", "|uuid: |id="),
    ExampleFamily(
        None,
        "????????|^???????|??????_????|^^^^^^^^|######|????-??????|//www",
        'name=|Note: |color: |class="|mode = |width=|https:|????: ',
    ),
    ExampleFamily(
        None, "????-?????-20##-??????-???|^???_^?????_##_????????|??????????????????##"
    ),
    ExampleFamily(
        None, "???? at ??? dot ?????|????? at ????.^??? dot|^^## ^^^^ ^^^^ ^^^^"
    ),
)


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and its ground-truth ``spans``."""
    families = ", ".join(
        f"struct({', '.join(f'{literal(value)} AS {name}' for name, value in family._asdict().items())})"
        for family in EXAMPLE_FAMILIES
    )
    templates_df = spark.range(count).selectExpr(
        "id", f"array({families})[id % {len(EXAMPLE_FAMILIES)}] AS family"
    )
    segments_df = templates_df.selectExpr(
        "family.kind",
        f"{_fill_template_sql('|^??? ?? ????? |???, ?????? |????. ', 'opening')} AS opening",
        f"{_fill_template_sql('family.leads', 'lead', quote=False)} AS lead",
        f"{_fill_template_sql('family.formats', 'value', quote=False)} AS value",
        f"{_fill_template_sql('family.trails', 'trail', quote=False)} AS trail",
        f"{_fill_template_sql('|. ^???? ???| ??? ??????|, ?? ????', 'closing')} AS closing",
    )
    return segments_df.selectExpr(
        "concat(opening, lead, value, trail, closing) AS text",
        """IF(kind IS NULL, array(), array(named_struct(
            'kind', kind,
            'start', length(opening) + length(lead),
            'stop', length(opening) + length(lead) + length(value)))) AS spans""",
    )


def _fill_template_sql(templates: str, salt: str, quote: bool = True) -> str:
    """Return SQL that picks a template and fills its placeholders using hashes of the row ``id``."""
    options = f"split({literal(templates) if quote else templates}, '[|]')"
    template = f"{options}[pmod(hash(id, '{salt}'), size({options}))]"
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', pmod(hash(id, '{salt}', i), {len(alphabet)}) + 1, 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    chars = f"transform(split({template}, ''), (mark, i) -> CASE mark {placeholder_cases} ELSE mark END)"
    return f"array_join({chars}, '')"
