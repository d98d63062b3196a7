{clean_trips}
