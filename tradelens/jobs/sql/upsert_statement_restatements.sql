{{current_lines}}
