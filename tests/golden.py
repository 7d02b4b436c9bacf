"""The ten-line golden case: two files whose first two columns are swapped.

All rows are made up for the tests.
"""

FILE_A = [
    ("L1", "P2", "A1", "CBC", "5.0", "g/dL", "2024-12-29 08:00:00", "2024-12-29 09:30:00"),
    ("L2", "P1", None, "CBC", "<5", "g/dL", "2024-12-29 23:30:00", "2024-12-30 00:15:30"),
    ("L3", None, "A2", "BMP", "9.0", "mmol/L", "2024-12-29 10:00:00", "2024-12-29 10:10:00"),
    ("L4", "P1", "A3", "BMP", "3.0", "mmol/L", "2024-12-30 10:00:00", "2024-12-30 09:30:00"),
    (None, None, None, None, None, None, None, None),
]
FILE_B = [
    ("L1", "P2", "A1", "CBC", "7.0", "g/dL", "2024-12-29 08:00:00", "2024-12-29 12:00:00"),
    ("L3", "P3", "A2", "BMP", "4.0", "mmol/L", "2024-12-30 10:00:00", "2024-12-30 10:00:00"),
    ("L5", "P3", "A4", "CBC", "8.0", "g/dL", "not-a-time", "2024-12-31 07:00:00"),
    ("L6", "P2", "A1", "TSH", "98.6F", "mIU/L", "2024-12-30 06:00:00", None),
    ("L7", "P4", "A5", "NA", "1.0", "g/dL", "2024-12-30 06:00:00", "2024-12-30 07:00:00"),
]
SCHEMA = (
    "arrival_seq bigint, source_file string, line_no int, lab_result_id string, patient_id string, "
    "admission_id string, test_type string, result_value string, unit string, "
    "collected_time string, completed_time string, remarks string"
)


def raw_rows(spark, partitions=3):
    rows, seq = [], 0
    for name, lines in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        for i, line in enumerate(lines, start=2):
            seq += 1
            rows.append((seq, name, i, *line, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
