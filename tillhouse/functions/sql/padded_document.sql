repeat('0', 8 - length($input)) || $input
