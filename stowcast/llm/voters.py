"""Labeling functions: cheap, noisy heuristics that vote on whether a text is toxic, or abstain."""

from dataclasses import dataclass

from stowcast.llm.terms import STEM_LENGTHS


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires on texts that contain one of its ``terms`` or match its RE2 ``pattern``."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    leaning: float = 1.0
    """Prior weight: 1 alone marks a text toxic, less is weak evidence, negative means non-toxic."""

    def __post_init__(self):
        for term in self.terms:
            if term.endswith("*") and len(term) - 1 not in STEM_LENGTHS:
                raise ValueError(f"The stem {term} must have 3 to 8 letters")


def _make_lexicon_function(
    name: str, terms: str, prior_weight: float = 1.0
) -> LabelingFunction:
    """Build a labeling function from space-separated terms; stems also match as whole words."""
    forms = {form for term in terms.split() for form in (term, term.removesuffix("*"))}
    return LabelingFunction(name, tuple(sorted(forms)), leaning=prior_weight)


# Common abusive and polite expressions, grouped by category and language.
BUILTIN_LABELING_FUNCTIONS = (
    _make_lexicon_function(
        "stupidity",
        "idiot* moron* stupid* imbecil* dumb dumbass cretin* dimwit* halfwit*",
    ),
    _make_lexicon_function(
        "worthlessness", "loser losers pathetic worthless lowlife* deadbeat*"
    ),
    _make_lexicon_function(
        "disgust", "disgusting scum scumbag* vermin filth repulsive"
    ),
    _make_lexicon_function(
        "ridicule", "clown clowns trash garbage jerk jerks fool fools freak freaks", 0.5
    ),
    _make_lexicon_function(
        "profanity",
        "fuck* shit shitty bullshit asshole* bitch* bastard* cunt* dickhead*",
    ),
    _make_lexicon_function(
        "german_insults",
        "arschloch dummkopf trottel vollidiot abschaum wichser hurensohn",
    ),
    _make_lexicon_function(
        "french_insults", "connard* connasse salope* abruti* crétin* imbécile* enculé*"
    ),
    _make_lexicon_function(
        "spanish_insults",
        "estúpid* imbécil* gilipollas pendej* cabrón malparid* escoria",
    ),
    LabelingFunction(
        "name_calling",
        pattern=r"(?i)you(?:'re| are)? (?:such |so |just )?(?:an? )?(?:\w+ )?"
        r"(?:idiot|moron|loser|stupid|fool|clown|trash|disgrace)",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)(?:i(?:'ll| will| am going to)|gonna) (?:kill|hurt|beat|destroy) you"
        r"|kill yourself|hope you die",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)shut up|go to hell|screw you|nobody (?:likes|wants) you",
    ),
    LabelingFunction(
        "masked_swearing", pattern=r"(?i)f[*#@]+c?k|sh[*#1]t|b[*#!1]tch|a[$*]{2}hole"
    ),
    _make_lexicon_function(
        "courtesy", "please thanks thank kindly regards danke bitte merci gracias", -0.5
    ),
)
