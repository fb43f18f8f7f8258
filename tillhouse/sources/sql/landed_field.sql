cells[list_position(names, '$input')]
