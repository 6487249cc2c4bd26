"""The bank's reference codes: Czech-to-English mappings and codes that are used untranslated."""

# How often an account's statements are issued.
FREQUENCIES = {
    "POPLATEK MESICNE": "monthly_issuance",
    "POPLATEK TYDNE": "weekly_issuance",
    "POPLATEK PO OBRATU": "issuance_after_transaction",
}

# Whether a client is the account owner or an authorised user.
HOLDER_TYPES = {"OWNER": "owner", "DISPONENT": "disponent"}

# Standing order payment categories. The misspelling "insurrance" matches the stored tables.
ORDER_CATEGORIES = {
    "POJISTNE": "insurrance_paymt",
    "SIPO": "household_paymt",
    "LEASING": "leasing_paymt",
    "UVER": "loan_paymt",
}

# Transaction types, operations and categories. Substring replacements are applied in this order.
TRANSACTION_TYPES = {"PRIJEM": "credit", "VYDAJ": "withdrawal"}
OPERATIONS = {
    "VYBER KARTOU": "creditcard_wd",
    "VKLAD": "credit_in_cash",
    "PREVOD Z UCTU": "coll_from_bank",
    "VYBER": "cash_wd",
    "PREVOD NA UCET": "remi_to_bank",
}
TRANSACTION_CATEGORIES = {
    "POJISTNE": "insurrance_paymt",
    "SLUZBY": "paymt_for_stmt",
    "UROK": "interest_credited",
    "SANKC. UROK": "sanction_interest",
    "SIPO": "household",
    "DUCHOD": "pension",
    "UVER": "loan_paymt",
}
# Transaction codes referenced directly by reports.
CREDIT = "PRIJEM"
WITHDRAWAL = "VYDAJ"
REMITTANCE = "PREVOD NA UCET"
OVERDRAFT_PENALTY = "SANKC. UROK"

# Card types; these codes are already in English.
CARD_TYPES = ("classic", "junior", "gold")

# Loan status: A = closed and repaid, B = closed and unpaid, C = active and current,
# D = active and in arrears.
GOOD_STATUSES = ("A", "C")
BAD_STATUSES = ("B", "D")
RUNNING_STATUSES = ("C", "D")
FINISHED_STATUSES = ("A", "B")
