"""Allowed values of the coded fields, matched exactly (no trimming, no case folding)."""

# sex of the case
SEX_CODES = ("M", "F", "U")
# hospitalized, icu_admission, died
YES_NO_UNKNOWN_CODES = ("Y", "N", "U")
# imported_flag, outbreak_associated
YES_NO_CODES = ("Y", "N")
# case classification
CASE_STATUS_CODES = ("Confirmed", "Probable", "Suspect")
# state of the public-health investigation
INVESTIGATION_STATUS_CODES = ("Open", "In Progress", "Complete", "Closed", "Unable to Complete")
# laboratory test result
LAB_RESULT_CODES = ("Positive", "Negative", "Indeterminate", "Pending")
# outcome of a traced contact
BECAME_CASE_CODES = ("Y", "N", "Unknown")

# investigation states that count as finished
FINISHED_INVESTIGATION = ("Complete", "Closed")

# coded fields of the case feed and their allowed values, in reporting order
CASE_CODE_RULES = (
    ("sex", SEX_CODES),
    ("hospitalized", YES_NO_UNKNOWN_CODES),
    ("icu_admission", YES_NO_UNKNOWN_CODES),
    ("died", YES_NO_UNKNOWN_CODES),
    ("case_status", CASE_STATUS_CODES),
    ("investigation_status", INVESTIGATION_STATUS_CODES),
    ("imported_flag", YES_NO_CODES),
    ("outbreak_associated", YES_NO_CODES),
)
LAB_CODE_RULES = (("result", LAB_RESULT_CODES),)
