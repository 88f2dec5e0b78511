translate(strip_accents($1), 'øłđØŁĐ', 'oldOLD')
  .replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe')
  .replace('ẞ', 'SS').replace('Æ', 'AE').replace('Œ', 'OE')
