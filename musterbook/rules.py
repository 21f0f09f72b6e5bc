"""Business rules and reference data for the cadet corps.

Synonym tables map a canonical label to its known variants. A label also matches itself, case-insensitively.
"""

from datetime import date

# Default as-of date for reports.
AS_OF = date(2026, 12, 31)

# Inclusive bounds of the date dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Length of the training course.
COURSE_MONTHS = 36

# Number of digits in a full phone number and in a national ID.
PHONE_DIGITS = 10
NATIONAL_ID_DIGITS = 12

# Canonical gender labels.
GENDERS = {"Male": (), "Female": ()}

# Canonical college names and their aliases.
COLLEGES = {
    "Delhi Technological University (DTU)": (
        "DTU",
        "D.T.U.",
        "Delhi Technological Uni",
        "Delhi Technological University",
    ),
}

# Squadron names are matched by prefix.
SQUADRONS = ("Alpha", "Bravo", "Charlie", "Delta")

# Enrollment statuses. When a cadet's postings conflict, the status listed first takes precedence.
STATUSES = {
    "Active": (),
    "Enrolled": (),
    "Completed": (),
    "Passed Out": (),
    "Inactive": (),
}

# Statuses that end a cadet's service. Every other status, including Inactive, counts as active.
CLOSED_STATUSES = ("Completed", "Passed Out", "Withdrawn")

# Attendance statuses and values of the late and excused flags, with their abbreviations.
ATTENDANCE_STATUSES = {"Present": ("P",), "Absent": ("A",)}
YES_NO_VALUES = {"Yes": ("Y",), "No": ("N",)}

# Camp types and their aliases.
CAMP_TYPES = {
    "CATC": ("CAT Camp",),
    "NIC": (),
    "TSC": (),
    "Army Attachment": ("Army Att.",),
    "ALC": (),
    "RDC": ("Republic Day Camp",),
    "EBSB": (),
}

# Camp locations and their known misspellings.
CAMP_LOCATIONS = {
    "Delhi": ("Dehli",),
    "Rajasthan": ("Rajastan",),
    "Kerala": ("Kerla",),
    "Punjab": ("Punjaab",),
    "Himachal Pradesh": ("Himachal Prdesh",),
    "Uttarakhand": ("Utrakhand",),
    "Assam": ("Asam",),
}

# The camp that every cadet must attend.
MANDATORY_CAMP = "CATC"

# Full name and typical duration in days of each camp type. IDs are assigned in this order, starting at 1.
CAMP_CATALOG = {
    "CATC": ("Combined Annual Training Camp", 14),
    "NIC": ("National Integration Camp", 12),
    "TSC": ("Thal Sainik Camp", 12),
    "Army Attachment": ("Army Attachment Camp", 15),
    "ALC": ("Advanced Leadership Camp", 12),
    "RDC": ("Republic Day Camp", 30),
    "EBSB": ("Ek Bharat Shreshtha Bharat", 10),
}

# Ranks and their titles, highest first. IDs and levels are assigned in this order, starting at 1.
RANK_TITLES = {
    "SUO": "Senior Under Officer",
    "JUO": "Junior Under Officer",
    "CQMS": "Company Quartermaster Sergeant",
    "CSM": "Company Sergeant Major",
    "SGT": "Sergeant",
    "CPL": "Corporal",
    "LCPL": "Lance Corporal",
    "CDT": "Cadet",
}

# Ranks and their aliases.
RANKS = {
    "SUO": (),
    "JUO": ("J U O",),
    "CQMS": (),
    "CSM": (),
    "SGT": ("Sergeant",),
    "CPL": (),
    "LCPL": ("L/CPL",),
    "CDT": ("Cadet",),
}

# Default rank for cadets with no rank assignment. Unknown ranks map to its level.
ENTRY_RANK = "CDT"

# Certificate types and their aliases.
CERTIFICATE_TYPES = {"A": ("A Cert",), "B": ("B Cert",), "C": ("C Cert",)}

# Requirements and typical training year of each certificate. IDs and levels are assigned in this order, starting at 1.
CERTIFICATE_CATALOG = {
    "A": ("Advanced Certificate - 3rd year completion with merit", 3),
    "B": ("Intermediate Certificate - 2nd year completion", 2),
    "C": ("Basic Certificate - 1st year completion", 1),
}

# Grades, best first. The grading curve never assigns a D.
PASSING_GRADES = ("A", "B", "C")
FAILING_GRADES = ("D", "F")
CURVE_FAILING_GRADE = "F"

# Inclusive upper bounds on percent rank for grades A, B and C, by attempt year.
GRADE_CUTOFFS = {
    2023: (0.80, 0.93, 0.98),
    2024: (0.50, 0.85, 0.96),
    2025: (0.85, 0.94, 0.98),
    2026: (0.65, 0.88, 0.97),
}
DEFAULT_GRADE_CUTOFFS = (0.70, 0.90, 0.97)

# Number of decimal places used when comparing scores.
SCORE_DECIMAL_PLACES = 4

# The fallback score for an attempt with no attendance is the cadet key's digits divided by 10**KEY_SCORE_EXPONENT.
KEY_SCORE_EXPONENT = 6

# Suffix appended to a failed attempt's ID to form its retry's ID.
RETRY_SUFFIX = "-R"

# Retry grade by the last digit of the cadet key.
RETRY_GRADES = {0: "C", 1: "B", 2: "B"}
DEFAULT_RETRY_GRADE = "A"
