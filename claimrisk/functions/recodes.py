"""SQL expressions for recoding the fraud label and disease flags."""

from claimrisk.functions.sql import literal
from claimrisk.schemas import LABEL

# Mappings from source codes to 0/1 values.
LABEL_CODES = {"No": 0, "Yes": 1}
RENAL_CODES = {"0": 0, "Y": 1}
CONDITION_CODES = {1: 0, 2: 1}


def recode(value: str, mapping: dict, default: str = "NULL") -> str:
    """Build a CASE expression that looks up ``value`` in ``mapping``, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {code!r} THEN {mapped_value}" for code, mapped_value in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {default} END"


def known_label(text: str = LABEL) -> str:
    """Map 'Yes' to 1, 'No' to 0 and anything else to null."""
    return recode(text, LABEL_CODES)


def fraud_label(text: str = LABEL) -> str:
    """Encode the training label: 1 for 'Yes' and 0 otherwise, including unknown labels."""
    return recode(text, LABEL_CODES, "0")


def condition_flag(code: str, strict: bool) -> str:
    """Recode a chronic condition to 0 or 1. Unknown codes become null if ``strict`` and pass through otherwise."""
    return recode(code, CONDITION_CODES, "NULL" if strict else code)


def renal_flag(text: str, strict: bool) -> str:
    """Recode renal disease to 0 or 1. Other values become null, but digit strings are cast to int unless ``strict``."""
    return recode(
        text,
        RENAL_CODES,
        "NULL" if strict else rf"if({text} RLIKE r'^\d{{1,9}}\z', int({text}), NULL)",
    )


def class_weight(weights: tuple[float, float], label: str = "label") -> str:
    """Return a row's class weight, given the ``weights`` for labels 0 and 1."""
    return f"if({label} = 1, {literal(weights[1])}, {literal(weights[0])})"
