"""A small labelled dataset to bootstrap a PII tagger, for users without their own annotations.

All names, numbers and secrets are synthetic and generated from templates. Each is embedded in
filler words of varied shapes, alongside numbers and cue words that are not PII.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish.runtime import create_local_dataframe

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template syntax: «» encloses the PII, # is a digit, % a hex digit, ^ an uppercase letter,
# * any letter or digit, ~ a word and & a capitalised word. {a|b} picks one of the alternatives.
PII_TEMPLATES = {
    "email": (
        "«~{|.~|_~|.##|##}@{~|~#|~.~|~#.~}.{com|org|net}»",
        "«~{|.~} {[at]|(at)} ~ {[dot]|(dot)} {com|org|net}»",
    ),
    "ip": (
        "«{##|1##}.{#|##|1##}.{##|1##}.{##|1##}»",
        "«%%%%:%%%:%%%%:{:|%%%%:%%%%:%%%%:}%%%%:%%%%»",
    ),
    "card": (
        "{|card |Visa }«{################|#### #### #### ####|####-####-####-####}»",
    ),
    "phone": (
        "{|call |Tel. }«+{#|##} {(###) ###-####|### ### ####|## ########|# ## ## ## ##}»",
        "{|call |phone: }«{(###) ###-####|###-###-####}»",
        "{call|Tel.|phone:|Fax|mobile} «{### ####|0## ### ####|0### #######|##########}»",
    ),
    "name": (
        "{Mr.|Mrs.|Ms|Dr.|Prof.|Herr|Frau|Madame|Señor} «{&|& &}»",
        "{Dear|Sincerely,|Regards,|Signed} «& &»",
        "{my name is|Name:|mein Name ist|nom:} «{&|& &}»",
    ),
    "secret": (
        '{token|secret|api_key|password} {=|:} "«{%%%%%%%%|}' + "%" * 32 + '»"',
        "{password:|Bearer|key:|token =} «^#{******|************|************************}»",
        "«{~_|^^^^}#" + "*" * 30 + "»",
    ),
    "id_number": (
        "{|SSN |ssn: }«###-##-####»",
        "{|IBAN |account }«^^####################»",
        "passport «^{|^}#######»",
    ),
    "address": ("«{#|##|###|####} & {Street|Avenue|Road|Lane}»",),
}

# Hard negatives: text that resembles PII but is not.
NEGATIVE_TEMPLATES = (
    "{#|##|###|####|#####|#.#|#.##|#,###|###,###|####-##-##|##/##/####|##:##|##:##:##|####-####}",
    "{version|Version|v.|~ ^^ ^^-^^} {#|#.#|#.#.#|#.##.#}{|.}",
    "{in|page|&} {##|####}{|,} {&|~|& &|## ###|(####)}",
    "{the|a|~} {name|key|token|card|call|account|secret|road|street|phone|dot|net|password} ~",
    "{at|At|is|Is|ist|est|Est|dear|signed|named}{|,|.} {~|~ ~|the &}",
    "{&|~} {at|is|ist|est}{|.} & {&|~}",
    "{~ = ~|~ = ##|~_~|~-~|~/~|~.~|www.~.com|https://~.org/~|~: &|^^-^^|~#|~()}",
)

_SYLLABLES = "a an be che da el er fo gi ha in jo ka li mo ne ou pa ré st th tion ü va zu".split()
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled ``spans``, deterministic for a seed."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    return create_local_dataframe(spark, rows, StructType.fromDDL(EXAMPLES_SCHEMA))


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    style = rng.choice([*["~~~~~&"] * 5, "&", "!", "~&!"])
    for _ in range(rng.randint(1, 3)):
        text += _generate_filler(rng, style)
        if rng.random() < 0.5:
            text += _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng) + " "
            continue
        kind = rng.choice(list(PII_TEMPLATES))
        prefix, entity, suffix = re.split(
            "[«»]", _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
        )
        start = len(text) + len(prefix)
        spans.append({"kind": kind, "start": start, "end": start + len(entity)})
        text += prefix + entity + suffix + _random_punctuation(rng) + " "
    return (text + _generate_filler(rng, style)).rstrip(), spans


def _generate_filler(rng: random.Random, style: str) -> str:
    """Generate filler words from the template symbols in ``style``; ! is an uppercase word."""
    words = []
    for symbol in rng.choices(style, k=rng.randint(0, 6)):
        word = (
            _fill_template("~", rng).upper()
            if symbol == "!"
            else _fill_template(symbol, rng)
        )
        words.append(word + _random_punctuation(rng) + " ")
    return "".join(words)


def _random_punctuation(rng: random.Random) -> str:
    symbols = rng.choice(string.punctuation) * rng.randint(1, 3)
    return rng.choices(["", ",", ".", symbols, " " + symbols], [14, 2, 2, 1, 1])[0]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "~&":
            word = "".join(
                rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4, 6, 9]))
            )
            return word.capitalize() if symbol == "&" else word
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    variant = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(map(expand_symbol, variant))
