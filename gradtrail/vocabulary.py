"""Constants for CRM enrollment statuses, degree types and data sources."""

ATTENDING = "Attending"
GRADUATED = "Graduated"
WITHDREW = "Withdrew"
TRANSFERRED = "Transferred out"
MATRICULATING = "Matriculating"
DID_NOT_MATRICULATE = "Did not matriculate"

LEFT_STATUSES = (TRANSFERRED, WITHDREW)
NOT_STARTED_STATUSES = (MATRICULATING, DID_NOT_MATRICULATE)
STARTED_STATUSES = (ATTENDING, GRADUATED, *LEFT_STATUSES)

BACHELORS = "Bachelor's"
MASTERS = "Master's"
ASSOCIATES = "Associate's"
ASSOCIATES_OR_CERTIFICATE = "Associate's or Certificate (TBD)"
CERTIFICATE = "Certificate"
TRADE = "Trade/Vocational"
EMPLOYMENT = "Employment"

MILITARY = "Military Enlistment"

REGISTRY_SOURCE = "Registry"
TRANSCRIPT_SOURCE = "Transcript/Grade Report"
COORDINATOR_SOURCE = "Coordinator Verified"

# Placeholder ID for a contact or account that is missing from the CRM.
MISSING_ID = "N/A"
