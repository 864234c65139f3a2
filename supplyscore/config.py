"""Domain constants: category weights, risk bands, catalogues and file policy.

Everything here is plain data. Operators turn these values into literal
Spark expressions, so Catalyst folds them into the generated code.
"""

from __future__ import annotations

from typing import Final

ENVIRONMENTAL: Final = "Environmental"
SOCIAL: Final = "Social"
GOVERNANCE: Final = "Governance"
ECONOMIC: Final = "Economic"

# The three scored categories and their weights in the overall score.
# Any other category (Economic, free text) is shown but carries no weight.
CATEGORY_WEIGHTS: Final[tuple[tuple[str, float], ...]] = (
    (ENVIRONMENTAL, 0.40),
    (SOCIAL, 0.35),
    (GOVERNANCE, 0.25),
)
SCORED_CATEGORIES: Final[tuple[str, ...]] = tuple(c for c, _ in CATEGORY_WEIGHTS)

# Risk bands, a high score being good. Each band holds scores from its lower
# bound (inclusive) up to the next band's lower bound.
RISK_BANDS: Final[tuple[tuple[str, float], ...]] = (
    ("Critical", float("-inf")),
    ("High", 30.0),
    ("Medium", 50.0),
    ("Good", 70.0),
    ("Excellent", 85.0),
)
BAND_NAMES: Final[tuple[str, ...]] = tuple(b for b, _ in RISK_BANDS)
AT_RISK_BANDS: Final[tuple[str, ...]] = ("Critical", "High")

# Display colour of each risk band (dashboard badges).
BAND_COLOURS: Final[dict[str, str]] = {
    "Critical": "#d32f2f",
    "High": "#f57c00",
    "Medium": "#fbc02d",
    "Good": "#388e3c",
    "Excellent": "#1565c0",
}

# Disclosure-level indicator codes per scored category.
DISCLOSURE_CODES: Final[dict[str, tuple[str, ...]]] = {
    ENVIRONMENTAL: ("GRI 301-1", "GRI 302-1", "GRI 303-1", "GRI 305-1",
                    "GRI 306-3", "GRI 307-1", "GRI 308-1"),
    SOCIAL: ("GRI 401-1", "GRI 403-1", "GRI 405-1", "GRI 408-1",
             "GRI 413-1", "GRI 414-1"),
    GOVERNANCE: ("GRI 201-1", "GRI 205-1", "GRI 206-1", "GRI 207-1"),
}

# Topic-level indicator codes per category, used by bulk feeds.
TOPIC_CODES: Final[dict[str, tuple[str, ...]]] = {
    ECONOMIC: ("GRI 201",),
    GOVERNANCE: ("GRI 205", "GRI 206"),
    ENVIRONMENTAL: ("GRI 301", "GRI 302", "GRI 303", "GRI 305", "GRI 306"),
    SOCIAL: ("GRI 401", "GRI 403", "GRI 404", "GRI 405", "GRI 413"),
}

# Short titles written for codes that the seeding jobs insert.
SEED_TITLES: Final[dict[str, str]] = {
    "GRI 301-1": "Materials used by weight or volume",
    "GRI 302-1": "Energy consumption within the organisation",
    "GRI 303-1": "Water withdrawal",
    "GRI 305-1": "Direct greenhouse gas emissions",
    "GRI 306-3": "Waste generated",
    "GRI 307-1": "Compliance with environmental law",
    "GRI 308-1": "Suppliers screened on environmental criteria",
    "GRI 401-1": "New hires and employee turnover",
    "GRI 403-1": "Occupational health and safety management",
    "GRI 405-1": "Diversity of governance bodies and employees",
    "GRI 408-1": "Operations at risk of child labour",
    "GRI 413-1": "Operations with local community engagement",
    "GRI 414-1": "Suppliers screened on social criteria",
    "GRI 201-1": "Direct economic value generated and distributed",
    "GRI 205-1": "Operations assessed for corruption risk",
    "GRI 206-1": "Legal actions on anti-competitive behaviour",
    "GRI 207-1": "Approach to tax",
    "GRI 201": "Economic performance",
    "GRI 205": "Anti-corruption",
    "GRI 206": "Anti-competitive behaviour",
    "GRI 301": "Materials",
    "GRI 302": "Energy",
    "GRI 303": "Water and effluents",
    "GRI 305": "Emissions",
    "GRI 306": "Waste",
    "GRI 401": "Employment",
    "GRI 403": "Occupational health and safety",
    "GRI 404": "Training and education",
    "GRI 405": "Diversity and equal opportunity",
    "GRI 413": "Local communities",
}

# Evidence upload policy: allowed extensions (lower case) and maximum size.
EVIDENCE_EXTENSIONS: Final[tuple[str, ...]] = ("pdf", "png", "jpg", "jpeg", "docx")
MAX_EVIDENCE_BYTES: Final[int] = 10 * 1024 * 1024

# Score texts in a feed that stand for "no score" rather than a bad value.
MISSING_SCORE_TOKENS: Final[tuple[str, ...]] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN",
)

# The ten columns every assessment feed must carry, in delivery order.
FEED_COLUMNS: Final[tuple[str, ...]] = (
    "supplier_name", "location", "sector", "gri_indicator_code",
    "gri_indicator_name", "gri_category", "score", "evidence_notes",
    "assessed_date", "assessor",
)
