"""Flow capture metadata: features, CSV header names, labels and attack families."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from flowsift.errors import UnsupportedYearError

YEARS = (2017, 2018)
LABEL_HEADER = "Label"
BENIGN_LABELS = ("BENIGN", "Benign")
INVALID_LABELS = ("Unknown", "0", "", "nan")


class Feature(NamedTuple):
    """A feature's column name and its CSV header name in each year."""

    column: str
    name_2017: str | None
    name_2018: str | None

    def header_name(self, year: int) -> str | None:
        """Return the CSV header name for `year`, or None if that year lacks the feature."""
        return self.name_2017 if validate_year(year) == 2017 else self.name_2018


Catalog = Sequence[Feature]

# The selected flow features in model input order, with their 2017 and 2018 CSV header names.
DEFAULT_CATALOG: Catalog = (
    Feature("dst_port", "Destination Port", "Dst Port"),
    Feature("protocol", None, "Protocol"),
    Feature("flow_duration", "Flow Duration", "Flow Duration"),
    Feature("tot_fwd_pkts", "Total Fwd Packets", "Tot Fwd Pkts"),
    Feature("tot_bwd_pkts", "Total Backward Packets", "Tot Bwd Pkts"),
    Feature("totlen_fwd_pkts", "Total Length of Fwd Packets", "TotLen Fwd Pkts"),
    Feature("totlen_bwd_pkts", "Total Length of Bwd Packets", "TotLen Bwd Pkts"),
    Feature("flow_byts_s", "Flow Bytes/s", "Flow Byts/s"),
    Feature("flow_pkts_s", "Flow Packets/s", "Flow Pkts/s"),
    Feature("init_fwd_win_byts", "Init_Win_bytes_forward", "Init Fwd Win Byts"),
    Feature("init_bwd_win_byts", "Init_Win_bytes_backward", "Init Bwd Win Byts"),
    Feature("fwd_pkt_len_mean", "Fwd Packet Length Mean", "Fwd Pkt Len Mean"),
    Feature("bwd_pkt_len_mean", "Bwd Packet Length Mean", "Bwd Pkt Len Mean"),
    Feature("flow_iat_mean", "Flow IAT Mean", "Flow IAT Mean"),
    Feature("fwd_iat_mean", "Fwd IAT Mean", "Fwd IAT Mean"),
    Feature("bwd_iat_mean", "Bwd IAT Mean", "Bwd IAT Mean"),
    Feature("psh_flag_cnt", "PSH Flag Count", "PSH Flag Cnt"),
    Feature("ack_flag_cnt", "ACK Flag Count", "ACK Flag Cnt"),
    Feature("syn_flag_cnt", "SYN Flag Count", "SYN Flag Cnt"),
    Feature("fin_flag_cnt", "FIN Flag Count", "FIN Flag Cnt"),
    Feature("rst_flag_cnt", "RST Flag Count", "RST Flag Cnt"),
    Feature("pkt_len_mean", "Packet Length Mean", "Pkt Len Mean"),
    Feature("pkt_len_std", "Packet Length Std", "Pkt Len Std"),
    Feature("fwd_pkt_len_std", "Fwd Packet Length Std", "Fwd Pkt Len Std"),
    Feature("bwd_pkt_len_std", "Bwd Packet Length Std", "Bwd Pkt Len Std"),
    Feature("fwd_seg_size_min", "min_seg_size_forward", "Fwd Seg Size Min"),
    Feature("fwd_act_data_pkts", "act_data_pkt_fwd", "Fwd Act Data Pkts"),
)

FEATURES = tuple(feature.column for feature in DEFAULT_CATALOG)

# Maps raw attack labels, as spelled in the 2017 and 2018 captures, to attack families.
DEFAULT_FAMILIES = {
    "Web Attack - Brute Force": "Brute Force",
    "Web Attack - Sql Injection": "Web Attack",
    "Web Attack - XSS": "Web Attack",
    "Infiltration": "Web Attack",
    "Heartbleed": "Web Attack",
    "DoS GoldenEye": "DoS",
    "DoS Hulk": "DoS",
    "DoS Slowhttptest": "DoS",
    "DoS slowloris": "DoS",
    "FTP-Patator": "Brute Force",
    "SSH-Patator": "Brute Force",
    "Brute Force -Web": "Brute Force",
    "Brute Force -XSS": "Brute Force",
    "SQL Injection": "Web Attack",
    "Infilteration": "Web Attack",
    "DDOS attack-HOIC": "DDoS",
    "DDoS attacks-LOIC-HTTP": "DDoS",
    "DDOS attack-LOIC-UDP": "DDoS",
    "DoS attacks-Hulk": "DoS",
    "DoS attacks-SlowHTTPTest": "DoS",
    "DoS attacks-GoldenEye": "DoS",
    "DoS attacks-Slowloris": "DoS",
    "FTP-BruteForce": "Brute Force",
    "SSH-Bruteforce": "Brute Force",
}


def validate_year(year: int) -> int:
    """Return `year`, or raise `UnsupportedYearError` if its feature schema is unknown."""
    if year not in YEARS:
        raise UnsupportedYearError(
            f"No feature layout for year {year!r}; use one of {YEARS}."
        )
    return year


def get_feature_columns(year: int, catalog: Catalog = DEFAULT_CATALOG) -> list[str]:
    """Return the names of the feature columns available for `year`."""
    return [
        feature.column for feature in catalog if feature.header_name(year) is not None
    ]


def feature_schema(features: Iterable[str] = FEATURES) -> str:
    """Return a DDL schema fragment for the feature columns."""
    return ", ".join(f"{feature} double" for feature in features)
