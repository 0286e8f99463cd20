"""Clinical code and vocabulary rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col, trim_ws

# ICD-10 chapter by first letter of the code.  D and H are split by the first
# two digits (D00-D48 neoplasms, H00-H59 eye) in ``icd10_chapter``.
ICD10_CHAPTERS = {
    "A": "Infectious and parasitic", "B": "Infectious and parasitic",
    "C": "Neoplasms",
    "E": "Endocrine/metabolic",
    "F": "Mental/behavioral",
    "G": "Nervous system",
    "I": "Circulatory",
    "J": "Respiratory",
    "K": "Digestive",
    "L": "Skin",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "O": "Pregnancy/childbirth",
    "P": "Perinatal",
    "Q": "Congenital",
    "R": "Symptoms/signs",
    "S": "Injury/poisoning", "T": "Injury/poisoning",
    "V": "External causes", "W": "External causes", "X": "External causes", "Y": "External causes",
    "Z": "Health services",
}


def icd10_chapter(code: str | Column) -> Column:
    """Chapter name of an ICD-10 code; unknown for U, other characters, empty or null."""
    t = F.upper(trim_ws(code))
    letter = F.substring(t, 1, 1)
    digits = F.substring(F.regexp_replace(t, r"[^0-9]", ""), 1, 2)
    n = F.when(digits != "", digits.cast("int"))
    expr = (F.when(letter == "D", F.when(n <= 48, F.lit("Neoplasms")).otherwise(F.lit("Blood/immune")))
             .when(letter == "H", F.when(n <= 59, F.lit("Eye")).otherwise(F.lit("Ear"))))
    for k, v in ICD10_CHAPTERS.items():
        expr = expr.when(letter == k, F.lit(v))
    return expr.otherwise(F.lit("unknown"))


# Note title rules: the first group with a keyword inside the lower-cased title wins.
NOTE_RULES = (
    ("admission", ("admit", "admission", "intake", "evaluation")),
    ("discharge", ("discharge", "d/c", "dc")),
    ("lab_review", ("lab", "test", "result", "review")),
    ("nursing", ("nursing", "nurse", "rn", "progress documentation")),
    ("consultation", ("consult", "consultation", "specialist")),
    ("progress", ("progress", "rounding", "follow-up", "daily")),
    ("procedure", ("procedure", "interventional", "surgery", "operative")),
)
NOTE_LABELS = tuple(label for label, _ in NOTE_RULES) + ("other",)


def note_category_rule(text: str | Column, rules=NOTE_RULES) -> Column:
    """Standard note label from a free-text title by ordered keyword groups."""
    t = F.lower(trim_ws(text))
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit("other")), F.lit("other"))


# Significance classes counted as high risk.
PATHOGENIC = ("pathogenic", "likely pathogenic")
# Classes shown separately on the variant scatter; everything else is "other".
SCATTER_CLASSES = ("pathogenic", "likely pathogenic", "uncertain significance", "benign")


def is_pathogenic(sig: str | Column) -> Column:
    return F.coalesce(F.lower(trim_ws(sig)).isin(*PATHOGENIC), F.lit(False))


def significance_class(sig: str | Column) -> Column:
    t = F.lower(trim_ws(sig))
    return F.when(t.isin(*SCATTER_CLASSES), t).otherwise(F.lit("other"))


# Supported extract extensions.
EXTENSIONS = (".csv", ".xlsx", ".xls", ".parquet", ".json")
# File routing: the first dataset whose substring occurs in the lower-cased name wins.
ROUTES = (
    ("notes", ("note",)),
    ("diagnoses", ("diagnos", "icd")),
    ("variants", ("variant", "genomic")),
    ("labs", ("lab", "test")),
    ("patients", ("patient",)),
    ("medications", ("medication",)),
)
# Column names that identify the patient, earliest first.
PATIENT_ID_ALIASES = ("patient_ref", "patientid", "patient_id", "patient")
# Names under which sites deliver the other patient columns, earliest first.
PATIENT_COLUMN_ALIASES = {
    "first_name": ("first_name", "firstname", "given_name", "name.given"),
    "last_name": ("last_name", "lastname", "surname", "family_name", "name.family"),
    "date_of_birth": ("date_of_birth", "birthdate", "dob"),
    "sex": ("sex", "gender"),
    "blood_group": ("blood_group", "bloodtype"),
    "admission_dt": ("admission_dt", "encounter.admissiondate"),
    "discharge_dt": ("discharge_dt", "encounter.dischargedate"),
    "site": ("site", "encounter.facility"),
    "contact_phone": ("contact_phone", "contact.phone"),
    "contact_email": ("contact_email", "contact.email"),
}


def route_dataset(file_name: str | Column, routes=ROUTES) -> Column:
    t = F.lower(col(file_name))
    expr = None
    for dataset, words in routes:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(dataset)) if expr is None else expr.when(cond, F.lit(dataset))
    return expr


def file_name(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def extension(name: str | Column) -> Column:
    n = F.lower(col(name))
    return F.regexp_extract(n, r"(\.[^.]*)$", 1)
