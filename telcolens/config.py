"""Code lists and prefix rules shared by every job.

All business constants live here so that a change of a code list is one edit.
"""

from __future__ import annotations

# The 52 subscriber attributes of a directory export, in their documented order.
SUBSCRIBER_ATTRIBUTES = (
    "MSISDN IMSI CSP CSLOC VLRADD PDPCP TICK OBO OBI OBR TS11 TS21 TS22 PRBT NAM DCF CAW HOLD CFB CFNRC CFNRY CFU "
    "CLIR SOCLIR SOCLIP CLIP CAT EpsImeiSv EpsLastUpdateLocationDate EpsLastActivityDate EpsAccessRestriction "
    "EpsStnSr EpsAutomaticProvisioned EpsRoamAllow EpsRoamRestrict EpsRoamingServiceAreaId ImsLastActivityDate "
    "ImsRoamAllow ImsBarrInd COLP SOCOLP EpsIndDefContextId EpsIndMappingContextId EpsProfileId EpsUserIpV4Address "
    "IMPI CFUT10FNUM CFBTS10FNUM CFNRCTS10FNUM CFNRYTS10FNUM DCFTS10FNUM SCHAR"
).split()

# Base64-encoded call-forwarding numbers (decoded to swapped-nibble digits).
FORWARDING_ATTRIBUTES = ("CFUT10FNUM", "CFBTS10FNUM", "CFNRCTS10FNUM", "CFNRYTS10FNUM", "DCFTS10FNUM")
# Base64-encoded little-endian subscriber character.
SCHAR_ATTRIBUTE = "SCHAR"

# Default day the dashboards report on, and the date of the next landing run.
DEFAULT_AS_OF = "2025-01-10"
DEFAULT_RUN_DATE = "2025-01-11"

# VLRADD prefix of visitor registers inside the home network.
LOCAL_VLR_PREFIX = "1920117900"

# APN mapping values that count as a healthy VoLTE provisioning.
HEALTHY_APNS = ("15$2008300586", "15$1008300586")

VOLTE_TICK = "215"

# Circuit-switched service classes by TICK, first match; the extra column tells which field must be empty.
CS_SERVICE_CLASSES = (
    ("201", None, "CS RPT"),
    ("205", None, "CS Call Screening"),
    ("203", None, "CS RPT + Call Screening"),
    ("190", "EpsProfileId", "Normal CS Subscriber"),
    ("242", "PDPCP", "PreActive Dial"),
)

# TICK codes of circuit-switched subscribers in the network mix.
CS_TICKS = ("190", "201", "203", "205")

# PDPCP codes that allow VoWiFi on 4G; the 5G codes are the same with a leading 5.
VOWIFI_4G_PDPCP = ("401", "405", "407", "412", "419", "420", "426", "467")
VOWIFI_5G_PDPCP = ("501", "505", "507", "512", "519", "520", "526", "567")

# SCHAR classes.
SCHAR_CLASSES = (("2", "Data SIM"), ("0", "Mobile Internet"), ("5", "Kidzo1"), ("6", "Kidzo2"))

# LTE profiles of 5G data SIMs.
DATA_SIM_5G_PROFILES = (
    "503", "511", "524", "530", "531", "533", "535", "536", "537", "540", "554", "557",
    "578", "579", "580", "585", "592", "593", "594", "595", "5111", "5113", "5115",
)

# Call features counted in the adoption report: (label, attribute).
CALL_FEATURES = (
    ("CFU", "CFU"), ("CFB", "CFB"), ("HOLD", "HOLD"), ("CAW", "CAW"),
    ("MCN", "DCF"), ("CLIR", "CLIR"), ("COLP", "COLP"),
)

# Profile labels of the subscriber lookup.
SERVICE_LABELS = (
    ("215", "VoLTE"), ("201", "RPT (Call Tone)"), ("203", "RPT + Call Screening"),
    ("205", "Call Screening"), ("N", "Not Configured"),
)
NETWORK_LABELS_BY_FIRST_DIGIT = (("5", "5G"), ("4", "4G+"), ("3", "4G"), ("1", "3G/2G"))
VOWIFI_LABELS = (("0", "VoWiFi Enabled"), ("32", "Data Only (No VoWiFi)"), ("128", "All Data Barred"))

# STN-SR prefix of fixed session transfer numbers.
STN_SR_FIXED_PREFIX = "201100000000"

# Number portability: operator prefixes and the code of a port out of home to each competitor.
HOME_PREFIX = "2011"
HOME_NAME = "HOME"
PORT_IN_CODE = "QPM"
COMPETITORS = (
    # (name, prefix, out code)
    ("Vodafone", "2010", "QPI"),
    ("Orange", "2012", "QPE"),
    ("WE", "2015", "QPQ"),
)
PORTING_CODES = ("QPM", "QPI", "QPE", "QPQ")

# ENUM nodes in reporting order.
ENUM_NODES = ("SIPW", "KIPW", "YIPW")
# Tokens that stand for a missing field in ENUM dumps.
ENUM_NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>", "#N/A")

# Retention in days per table (the boundary day stays).
RETENTION_DAYS = {"subscriber_snapshot": 7, "porting_records": 30, "report_log": 15}
REPORT_CANDIDATE_DATES = 15

# Roaming country rules: (country, VLRADD prefix).
ROAMING_COUNTRY_PREFIXES = (
    ("Algeria", "19213"), ("Bahrain", "19973"), ("Ethiopia", "19251"), ("France", "1933"),
    ("Germany", "1949"), ("Iraq", "19964"), ("Italy", "1939"), ("Jordan", "19962"),
    ("Kuwait", "19965"), ("Lebanon", "19961"), ("Libya", "19218"), ("Morocco", "19212"),
    ("Netherlands", "1931"), ("Oman", "19968"), ("Palestine", "19972"), ("Qatar", "19974"),
    ("Saudi Arabia", "19966"), ("Spain", "1934"), ("Sudan", "19249"), ("Syria", "19963"),
    ("Tunisia", "19216"), ("UAE", "19971"), ("UK", "1944"), ("Yemen", "19967"),
)

# Roaming operator rules: (country, operator, VLRADD prefixes).
ROAMING_OPERATOR_PREFIXES = (
    ("Algeria", "Mobilis", ("19213661",)), ("Algeria", "Djezzy", ("19213770",)), ("Algeria", "Ooredoo", ("1921350",)),
    ("Bahrain", "STC", ("1997333",)), ("Bahrain", "Zain", ("1997336",)), ("Bahrain", "Batelco", ("1997339",)),
    ("Ethiopia", "Ethio Telecom", ("1925191",)),
    ("France", "Bouygues", ("1933660",)), ("France", "Orange", ("1933689",)), ("France", "SFR", ("1933609",)),
    ("France", "Free", ("1933695",)),
    ("Germany", "O2", ("1949176", "1949172")), ("Germany", "Telekom", ("1949177",)),
    ("Germany", "Vodafone", ("1949171",)),
    ("India", "Aircell", ("199197",)), ("India", "Airtel", ("199198", "1991981")), ("India", "Tata", ("199195",)),
    ("India", "Vodafone Idea", ("199196",)),
    ("Iraq", "Asiacell", ("199647701",)), ("Iraq", "Korek", ("199647802",)), ("Iraq", "Zain", ("1996475",)),
    ("Italy", "Wind Tre", ("1939391", "1939339", "1939320")), ("Italy", "TIM", ("1939335", "1939349", "19393519")),
    ("Jordan", "Orange", ("1996279",)), ("Jordan", "Umniah", ("1996277",)), ("Jordan", "Zain", ("1996278",)),
    ("Kuwait", "STC", ("19965500",)), ("Kuwait", "Zain", ("1996596",)), ("Kuwait", "Ooredoo", ("199656",)),
    ("Lebanon", "Alfa", ("1996134",)), ("Lebanon", "Touch", ("1996139",)),
    ("Libya", "Almadar", ("1921891",)), ("Libya", "Libyana", ("1921892",)),
    ("Morocco", "Orange", ("192126639",)), ("Morocco", "Maroc Telecom", ("19212661",)),
    ("Morocco", "inwi", ("19212640",)),
    ("Netherlands", "KPN", ("193165",)), ("Netherlands", "Vodafone", ("193162",)),
    ("Netherlands", "T-Mobile", ("193154", "193163")),
    ("Oman", "Ooredoo", ("1996895",)), ("Oman", "Omantel", ("1996892",)),
    ("Pakistan", "Jazz", ("1992345", "1992333", "1992321", "199231")), ("Pakistan", "Zong", ("1992300",)),
    ("Palestine", "Jawwal", ("1997259",)), ("Palestine", "Ooredoo", ("1997256",)),
    ("Qatar", "Ooredoo", ("1997477",)), ("Qatar", "Vodafone", ("1997455",)),
    ("Saudi Arabia", "STC", ("1996650",)), ("Saudi Arabia", "Mobily", ("1996656",)),
    ("Saudi Arabia", "Zain", ("1996659",)),
    ("Spain", "Airtel", ("19346404",)), ("Spain", "Movistar", ("1934607",)), ("Spain", "Orange", ("1934609",)),
    ("Spain", "Yoigo", ("1934622",)),
    ("Sudan", "Zain", ("1924991",)), ("Sudan", "Sudani", ("1924912",)), ("Sudan", "Vivacell", ("1924995",)),
    ("Syria", "Syriatel", ("1996394",)), ("Syria", "MTN", ("1996393",)),
    ("Tunisia", "Tunisie Telecom", ("192165",)), ("Tunisia", "Ooredoo", ("1921622",)),
    ("Tunisia", "Orange", ("1921698",)),
    ("Turkey", "Turk Telekom", ("1990505",)), ("Turkey", "Turkcell", ("1990559",)),
    ("Turkey", "Vodafone", ("1990532",)),
    ("UAE", "Etisalat", ("1997150",)), ("UAE", "du", ("1997155",)),
    ("UK", "O2", ("19447781", "19447953")), ("UK", "EE", ("19447782", "19447802")),
    ("UK", "Vodafone", ("1944973", "1944385", "194478297", "19447624")), ("UK", "Sure", ("19447797",)),
    ("Yemen", "Sabafon", ("1996771",)), ("Yemen", "MTN", ("1996770",)),
)


def operator_prefix_pairs():
    """(prefix, '<country> - <operator>') for every operator rule."""
    return [(p, f"{country} - {op}") for country, op, prefixes in ROAMING_OPERATOR_PREFIXES for p in prefixes]
