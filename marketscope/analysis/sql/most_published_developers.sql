SELECT row_number() OVER (ORDER BY app_count DESC, developer)::INTEGER AS rank, * FROM _names QUALIFY rank <= 20
