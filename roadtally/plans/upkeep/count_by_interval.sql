SELECT interval_start, name, count(*)::INTEGER AS total, arrival_day FROM named_rows GROUP BY ALL
