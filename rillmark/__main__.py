from rillmark.cli import main

main()
