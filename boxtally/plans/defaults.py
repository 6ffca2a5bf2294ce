"""Default job parameters. Each can be overridden per call or on the command line."""

from datetime import date

# The default reporting date, and the banks that scripts with a bank group are filtered to.
REPORTING_DATE = date(2024, 9, 1)
LISTED_BANKS = ("BANK10", "BANK11", "BANK12")

QUARTER = (date(2024, 7, 1), date(2024, 8, 1), date(2024, 9, 1))
EXTRACT_GROUPS = ("LARGEST", "NON-RESIDENT")
TRIAL_ROWS = 100

# Maximum number of concurrent requests to the LLM service.
CONCURRENT_CALLS = 32

# A flash figure uses the positions received within this many days of the reporting date.
FLASH_DAYS = 40
