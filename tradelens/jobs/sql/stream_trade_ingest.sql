{{current_flows}}
