"""Business values that appear verbatim in the outputs.

These strings are part of the file formats the shop's tools read, so they are
kept exactly as the business users know them (French, with accents).
"""

# Exclusion reasons, one per rule, from the strongest rule to the weakest.
REASON_PAIR = "Exclus — Fournisseur × Famille"
REASON_BRAND = "Exclus — Marque"
REASON_SUPPLIER = "Exclus — Fournisseur"
REASON_CODE = "Exclus — Code AGZ"

# Reason given to an offer whose deal price does not lower its price.
REASON_REJECTED = "Prix promo ≥ prix de vente"

# The import row type and the pricing outcomes.
IMPORT_ROW_TYPE = "promo"
OUTCOME_QUARANTINED = "quarantined"
OUTCOME_DROPPED = "dropped"
OUTCOME_EXCLUDED = "excluded"
OUTCOME_SKIPPED = "skipped"
OUTCOME_REJECTED = "rejected"
OUTCOME_DEAL = "promo"

# Deal margins outside [ALERT_LOW, ALERT_HIGH] raise an alert (bounds excluded).
ALERT_LOW = 5.0
ALERT_HIGH = 80.0

# Whole cells that mean "missing" in a price column of a catalog export.
MISSING_WORDS = ["NA", "N/A", "nan", "NaN", "NULL", "None", "null", ""]

# Whole cells of a raw export file that mean "missing".
MISSING_CELLS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Order states selected by default in the sales report, when any occurs.
DEFAULT_STATES = ["en_preparation", "expedie", "valide"]

# Placeholders for a missing rep and a missing state.
NO_REP_KEY = "(sans commercial)"
NO_REP_DISPLAY = "(Sans commercial)"
NO_STATE = "(Inconnu)"

# Label of the total row of the rep summary.
TOTAL_LABEL = "TOTAL"

# Layout codes of the two order exports.
LAYOUT_LINES = "B"
LAYOUT_RATES = "A"

# Header of the price import file, in column order.
PRICE_IMPORT_HEADER = [
    "Offre produit (cocher EST identifiant)",
    "Type",
    "Prix",
    "Date d'application",
    "Date fin (pour promo uniquement)",
    "Prix (ne pas importer)",
]

# Column headers of a catalog export file and our column names.
CATALOG_HEADERS = {
    "Produit - Code / Référence": "product_code",
    "Produit - pim_key": "product_key",
    "Famille Produit - pim_key": "family_key",
    "Marque Produit - pim_key": "brand_key",
    "Fournisseur produit - pim_key": "supplier_key",
    "OffreProduit - Prix de vente HT": "sale_price",
    "OffreProduit - Prix d'achat HT": "purchase_price",
    "OffreProduit - Id": "offer_id",
}

# Column headers of an order export file (after removing the "Commande - "
# prefix) and our column names.
ORDER_HEADERS = {
    "Reference": "reference",
    "Auteur": "rep",
    "Etat": "state",
    "Prix produits (HT)": "gross_amount",
    "Prix final (HT)": "final_amount",
    "Remise (HT)": "discount_amount",
    "taux_marge": "margin_rate",
    "Detail de commande - prixAchatHt": "unit_costs",
    "Detail de commande - prixFinalHt": "line_totals",
    "Detail de commande - Quantité": "quantities",
}
ORDER_HEADER_PREFIX = "Commande - "

# Sheets and column headers of the exclusion workbook, as the business files
# name them (the supplier sheet name is spelt this way, with a final space).
EXCLUSION_SHEETS = {
    "codes": ("Code AGZ", ["Code AGZ"]),
    "suppliers": ("Founisseur ", ["Identifiant fournisseur seul"]),
    "brands": ("Marque", ["Identifiant marque seul"]),
    "pairs": ("Fournisseur famille", ["Identifiant fournisseur", "Identifiant famille"]),
}

# Column headers of the discount tier workbook (first sheet; row order is
# the tier priority).
TIER_HEADERS = ["Marge minimale", "Marge maximale", "Remise"]
