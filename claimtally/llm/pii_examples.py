"""Synthetic labelled examples for training the default PII model.

Each example is a value generated from a template below, optionally preceded by a context keyword. In a template,
``#`` is a random digit, ``~`` a random letter, ``^`` a random hex digit and a trailing ``!`` the Luhn check digit.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.expressions import to_sql_literals
from claimtally.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Templates labelled as PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~é~.~~@~~~~~.org",
        "~~~~ [at] ~~~~ [dot] com",
        "~~~.~~~(at)~~~~.de",
        "~~~~ at ~~~~~ dot net",
    ),
    "ip": (
        "1##[.]##[.]#[.]1##",
        "2001:db8:^^^^::^^^^",
        "2001:db8:^^:^^^^:^^^:^^^^:^^^^:^^",
        "1##.##.1##.#",
    ),
    "card": (
        "4###.####.####.###!",
        "4###########!",
        "5### #### #### ###!",
        "37## ###### ####!",
        "4##############!",
    ),
    "phone": (
        "(###) ###-####",
        "+## ### ####",
        "+1 (###) ###-####",
        "+## # ## ## ## ##",
    ),
}
# Templates labelled as PII unless preceded by a non-PII keyword.
_LIKELY_TEMPLATES = {"phone": ("###-###-####", "###.###.####"), "ssn": ("###-##-####",)}
# Templates labelled as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~ @ ~~~~~.com", "~~~~~ at ~~~~.org"),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": (
        "##########",
        "###-####",
        "0### ######",
        "0# ## ## ## ##",
        "0##/#######",
        "### ### ###",
    ),
    "ssn": ("#########", "### ## ####"),
}
# Templates never labelled as PII.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "1#:3#:2#",
        "#.#######",
        "##.###.###",
        "## ## ## ##",
    ),
    *(
        "978-#-###-#####-#",
        "3##.4##.#.7##",
        "~~-#########",
        "~~##########~",
        "$#########",
        "/##########/",
    ),
    *(
        f"{number} {unit}"
        for number, unit in product(("#########", "## ### ###"), UNITS)
    ),
)
_NEUTRAL_CONTEXTS = ("", "and", "see", "it was", "und", "pour", "con")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000
) -> DataFrame:
    """Generate deterministic rows of ``text`` and labelled PII ``spans``, each with ``kind``, ``start`` and ``end``."""
    cases = [
        (None, template, keywords)
        for template in _NON_PII_TEMPLATES
        for keywords in (_NEUTRAL_CONTEXTS, NON_PII_KEYWORDS)
    ]
    for templates_by_kind, num_pii_contexts in (
        (_UNAMBIGUOUS_TEMPLATES, 3),
        (_LIKELY_TEMPLATES, 2),
        (_AMBIGUOUS_TEMPLATES, 1),
    ):
        for kind, templates in templates_by_kind.items():
            for template, (context_index, keywords) in product(
                templates,
                enumerate(
                    (CONTEXT_KEYWORDS[kind], _NEUTRAL_CONTEXTS, NON_PII_KEYWORDS)
                ),
            ):
                cases.append(
                    (
                        kind if context_index < num_pii_contexts else None,
                        template,
                        keywords,
                    )
                )
    cases_sql = ", ".join(
        f"({to_sql_literals([kind, template])}, array({to_sql_literals(keywords)}))"
        for kind, template, keywords in cases
    )

    def choice_expr(options: str, salt: str) -> str:
        return f"{options}[pmod(hash(id, {salt}), size({options}))]"

    alphabets = {
        "#": "0123456789",
        "^": "0123456789abcdef",
        "~": "abcdefghijklmnopqrstuvwxyz",
    }
    when_clauses = " ".join(
        f"when '{placeholder}' then {choice_expr(f'array({to_sql_literals(alphabet)})', 'at')}"
        for placeholder, alphabet in alphabets.items()
    )
    value_expr = f"array_join(transform(split(layout, ''), (sign, at) -> case sign {when_clauses} else sign end), '')"
    check_digit_expr = "filter(sequence(0, 9), digit -> luhn_check(regexp_replace(draft, '[^0-9]', '') || digit))[0]"
    return (
        spark.range(num_examples, numPartitions=1)
        .selectExpr(
            "id",
            f"inline(array(array({cases_sql})[int(id % {len(cases)})])) as (kind, layout, cues)",
        )
        .selectExpr(
            "kind",
            f"""{choice_expr("cues", "'cue'")} || {choice_expr("array(' ', ': ', ' is ', ' number ')", "'link'")} as opening""",
            f"{value_expr} as draft",
            f"""{choice_expr("array('', '.', ', thanks', ' today', ' (new)')", "'closing'")} as closing""",
        )
        .selectExpr(
            f"concat(opening, replace(draft, '!', string({check_digit_expr})), closing) as text",
            """if(kind is null, array(),
                  array(struct(kind, length(opening) as start, length(opening || draft) as end))) as spans""",
        )
    )
