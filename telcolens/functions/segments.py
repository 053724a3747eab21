"""Subscriber segment rules as column predicates over snapshot rows.

Each rule is written once as SQL text built from the code lists in `config`, so a report that
combines many segments costs one expression parse per rule. Every predicate is NULL-safe
(returns false rather than NULL) so it can feed count_if or bool_or.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcolens import config as C


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _set(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} != '')"


def _flag(sql: str) -> str:
    return f"coalesce({sql}, false)"


VOLTE = _flag(f"TICK = '{C.VOLTE_TICK}'")
VOWIFI = _flag("EpsAccessRestriction = '0'")
FIVE_G = _flag("length(EpsProfileId) >= 3 AND (startswith(EpsProfileId, '3') OR startswith(EpsProfileId, '5')) "
               "AND EpsProfileId = PDPCP")
LOCAL = _flag(f"startswith(VLRADD, '{C.LOCAL_VLR_PREFIX}')")
ROAMING = f"({_set('VLRADD')} AND NOT {LOCAL})"
FIXED_FVNO = _flag(f"{_empty('VLRADD')} AND {_empty('TICK')} AND {_empty('PDPCP')} "
                   "AND length(MSISDN) BETWEEN 9 AND 11 AND contains(MSISDN, '611')")
CS_TICK = _flag(f"TICK IN ({_in(C.CS_TICKS)})")
HEALTHY_APN = _flag(f"EpsIndMappingContextId IN ({_in(C.HEALTHY_APNS)})")
HEALTHY_VOLTE_ROW = f"({VOLTE} AND {_set('EpsProfileId')} AND {HEALTHY_APN} AND {_set('IMPI')})"
DATA_SIM = f"({_empty('TICK')} AND ({_set('PDPCP')} OR {_set('EpsIndDefContextId')}))"


def volte() -> Column:
    return F.expr(VOLTE)


def vowifi() -> Column:
    return F.expr(VOWIFI)


def five_g() -> Column:
    return F.expr(FIVE_G)


def local() -> Column:
    return F.expr(LOCAL)


def roaming() -> Column:
    return F.expr(ROAMING)


def fixed_fvno() -> Column:
    return F.expr(FIXED_FVNO)


def cs_tick() -> Column:
    return F.expr(CS_TICK)


def cs_4g() -> Column:
    """Circuit-switched TICK with an LTE profile (trend definition, 5G not excluded)."""
    return F.expr(f"({CS_TICK} AND {_set('EpsProfileId')})")


def cs_2g3g() -> Column:
    return F.expr(f"({CS_TICK} AND {_empty('EpsProfileId')})")


def healthy_apn() -> Column:
    return F.expr(HEALTHY_APN)


def healthy_volte_row() -> Column:
    """VoLTE row whose directory side is healthy: profile, APN mapping and IMS identity present."""
    return F.expr(HEALTHY_VOLTE_ROW)


def unhealthy_volte_row() -> Column:
    return F.expr(f"({VOLTE} AND NOT {HEALTHY_VOLTE_ROW})")


def cs_service_class() -> Column:
    """Circuit-switched service label, first match; NULL when the row has none."""
    branches = []
    for tick, must_be_empty, label in C.CS_SERVICE_CLASSES:
        cond = f"TICK = '{tick}'" + (f" AND {_empty(must_be_empty)}" if must_be_empty else "")
        branches.append(f"WHEN {cond} THEN '{label}'")
    return F.expr(f"CASE {' '.join(branches)} END")


def network_class() -> Column:
    return F.expr(f"CASE WHEN {FIVE_G} THEN '5G' WHEN {VOLTE} THEN '4G VoLTE' "
                  f"WHEN {CS_TICK} AND {_empty('EpsProfileId')} THEN '2G/3G' WHEN {CS_TICK} THEN '4G' END")


def vowifi_access_class() -> Column:
    return F.expr(
        f"CASE WHEN EpsAccessRestriction = '0' AND PDPCP IN ({_in(C.VOWIFI_4G_PDPCP)}) THEN '4G + WiFi' "
        f"WHEN EpsAccessRestriction = '0' AND PDPCP IN ({_in(C.VOWIFI_5G_PDPCP)}) THEN '5G + WiFi' "
        "WHEN EpsAccessRestriction = '32' THEN 'Data Only (No VoWiFi)' "
        "WHEN EpsAccessRestriction = '63' THEN 'All Data Barred' END")


def schar_class() -> Column:
    branches = " ".join(f"WHEN SCHAR = '{code}' THEN '{label}'" for code, label in C.SCHAR_CLASSES)
    return F.expr(f"CASE {branches} WHEN {_set('SCHAR')} THEN 'Other' END")


def data_sim() -> Column:
    return F.expr(DATA_SIM)


def data_sim_2g3g() -> Column:
    return F.expr(f"({DATA_SIM} AND {_empty('EpsProfileId')})")


def data_sim_5g() -> Column:
    return F.expr(f"({DATA_SIM} AND {_flag(f'EpsProfileId IN ({_in(C.DATA_SIM_5G_PROFILES)})')})")


def corporate() -> Column:
    not_excluded = _flag("NOT endswith(EpsIndDefContextId, '37') AND NOT endswith(EpsIndDefContextId, '00')")
    return F.expr(f"({_set('EpsIndDefContextId')} AND {not_excluded})")
