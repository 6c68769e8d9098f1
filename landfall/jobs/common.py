"""Names shared by the jobs: the member and trade tables and their columns."""

from __future__ import annotations

MEMBER_KEY = "member_id"
MEMBER_TIME = "update_time"
MEMBER_COLUMNS = ["member_id", "member_no", "nick_name", "phone", "area_code", "member_level",
                  "balance", "status", "create_time", "update_time"]
LANDING_COLUMNS = MEMBER_COLUMNS + ["ods_date"]

TRADE_KEY = "trade_id"
TRADE_TIME = "create_time"
TRADE_COLUMNS = ["trade_id", "trade_no", "member_id", "area_code", "amount", "pay_channel",
                 "status", "create_time", "remark"]
