SELECT * FROM _new_signals
