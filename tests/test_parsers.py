"""Literal cases for the landing-file parsers and decoders. All file contents are made up for the tests."""
from telcolens.sources import manifest

SUBSCRIBER_LDIF = """# comment
dn: serv=CSPS,mscId=a1,dc=example
MSISDN: 201100000001
TICK: 215
TICK: 190
PDPCP:
SCHAR:: AgA=
CFUT10FNUM:: kQIRAAAAEA==

dn: serv=EPS,MSCID=a1,dc=example
PDPCP: 501
EpsIndMappingContextId: 1$5
EpsIndMappingContextId: 15$2008300586

dn: mscId=a2,dc=example
IMSI: 001010000000002

dn: dc=example
MSISDN: 201100000003
"""

PORTING_LDIF = """dn: MSISDN=201000000001,dc=example
NPREFIX:: QPM=
SUBSTYPE: 3
MSISDN: 201000000001

dn: MSISDN=201100000002,dc=example
NPREFIX:: QPI=
NPREFIX:: QPE=
MSISDN: 201100000002

dn: MSISDN=201100000003,dc=example
MSISDN: 201100000003
"""


MML = """ADD SCCPGTG:GTGNM="G1", OPC="H'64";
ADD SCCPGT:GTNM="ABC1", ADDR=K'201179000001, SPC="H'1A2B", GTGNM="G1";
ADD SCCPGT:GTNM="MSC2", ADDR=K'201179000002, GTGNM="G9", SPC="H'10";
ADD SCCPGT:GTNM="MSC3", ADDR=K'20117900003, GTGNM="G1";
/* MOC = CNACLD */
ADD CNACLD:PFX=K'010, RSNAME="R1";
ADD CNACLD:PFX=K'011, P=0;
/* MOC = OTHER */
ADD CNACLD:PFX=K'012, RSNAME="R2";"""

PRINTOUT = """<c7gsp;
0 1 4 201179000001 10
0 1 4 201179000004 20
0 1 4 201179000005 30
END
<c7gcp:gtrc=all;
GTRC PSP PTERM PINTER SSP
10 3-100 NO YES 3-101
GTRC PRIO LSH SP
20 1 1 2-200
   2 1 2-201
END
<c7spp:sp=all;
SP SPID
3-100 OWNSP abc1
2-200 NODE2
END
<c7gsp;
0 1 4 201179000009 10"""


def test_raw_file_order_survives_splitting(spark, tmp_path):
    from telcolens.sources.lines import read_text_lines

    path = tmp_path / "many.txt"
    path.write_text("".join(f"{i}\n" for i in range(200000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        got = [int(r.line) for r in read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(range(200000))


def test_unreadable_gzip_fails_unless_skipped(spark, tmp_path):
    import gzip

    import pytest

    from telcolens.sources.lines import read_text_lines

    with gzip.open(tmp_path / "MNP_good_20250110.ldif.gz", "wt") as fh:
        fh.write(PORTING_LDIF)
    # made-up broken file: a gzip header followed by garbage
    (tmp_path / "MNP_bad_20250110.ldif.gz").write_bytes(b"\x1f\x8b\x08\x00" + b"not really gzip" * 10)
    with pytest.raises(Exception):
        read_text_lines(spark, str(tmp_path)).count()
    lines = read_text_lines(spark, str(tmp_path), skip_unreadable=True)
    assert lines.select("file_name").distinct().collect()[0].file_name == "MNP_good_20250110.ldif.gz"
