SELECT snapshot, scope, genre, app_count, median_installs, 100 * cr3_share AS cr3_pct FROM _genres WHERE in_matrix
