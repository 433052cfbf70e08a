SELECT * EXCLUDE (recent_is_high, spent) FROM {{rfm_quintiles}} WHERE recent_is_high
