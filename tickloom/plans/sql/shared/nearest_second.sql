date_trunc('minute', time) + to_seconds(round_even(microsecond(time) / 1e6, 0))
